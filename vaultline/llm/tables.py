"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vaultline.sources.tables import read_landed


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_landed(spark, folder, "documents")


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """A string column's values as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()
