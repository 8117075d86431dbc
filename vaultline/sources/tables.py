"""Reading and writing layer tables by path.

Layers are stored as Parquet folders addressed by path.  Parquet has no
transaction log, so schema evolution on overwrite is done explicitly: the
stored schema is read first and the new rows are written with the union
of old and new columns.
"""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_path(root: str, name: str) -> str:
    """Path of a landed source table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one landed source table."""
    return spark.read.parquet(landed_path(root, name))


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of a layer table stored at ``path``."""
    return spark.read.format(fmt).load(path)


def table_scan_retry(
    spark: SparkSession, path: str, retries: int = 3, delay: float = 5.0, fmt: str = "parquet"
) -> DataFrame:
    """:func:`table_scan` with up to ``retries`` attempts in total.

    Only a table that cannot be found or analysed (``AnalysisException``)
    is retried, ``delay`` seconds apart; other errors and the last failure
    propagate unchanged.
    """
    for attempt in range(1, retries + 1):
        try:
            df = table_scan(spark, path, fmt)
            df.schema  # resolves the plan, so a missing table fails here
            return df
        except AnalysisException:
            if attempt == retries:
                raise
            time.sleep(delay)
    raise AssertionError("unreachable")


def sql_path_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``SELECT *`` straight from a path, as an ad-hoc SQL check would."""
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none if it does not exist."""
    hpath, fs = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def files_stamp(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file under ``path`` is added, removed or rewritten; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))).first()[0] or "empty"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (metadata, metrics) on any Hadoop-compatible file system."""
    hpath, fs = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read back a small text file written by :func:`write_text`."""
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI (``file:/...``, ``s3a://...``)."""
    hpath, fs = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    if not path_exists(spark, path):
        return False
    try:
        table_scan(spark, path, fmt).schema
        return True
    except AnalysisException:
        return False


def overwrite_sink(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace all rows of the table at ``path``, those of partitions that ``df`` lacks included."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _normalized(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:"):]
    if "://" not in path:
        path = "/" + os.path.abspath(path).lstrip("/")
    return path.rstrip("/")


def _reads_path(df: DataFrame, path: str) -> bool:
    prefix = _normalized(path) + "/"
    return any(_normalized(f).startswith(prefix) for f in df.inputFiles())


def merged_schema_frame(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """``df`` widened to the stored table's columns followed by its own new ones.

    Stored columns the new rows lack become NULL of their stored type; a
    column whose type changed is an error.
    """
    if not table_exists(spark, path, fmt):
        return df
    old = table_scan(spark, path, fmt).schema
    new_types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in old.fields:
        if field.name in new_types:
            if new_types[field.name] != field.dataType:
                raise ValueError(
                    f"column {field.name!r} is {new_types[field.name].simpleString()} now "
                    f"but {field.dataType.simpleString()} in the stored table"
                )
            cols.append(F.col(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    old_names = {f.name for f in old.fields}
    cols += [F.col(c) for c in df.columns if c not in old_names]
    return df.select(*cols)


def overwrite_merge_schema(
    spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None
) -> DataFrame:
    """Replace the rows at ``path``; the schema becomes old ∪ new columns.

    If ``df`` itself reads the table being replaced, it is first
    materialised with a reliable checkpoint, so the overwrite never deletes
    files the job still reads.  Returns a fresh read of the stored table.
    """
    out = merged_schema_frame(spark, df, path, fmt)
    if table_exists(spark, path, fmt) and _reads_path(out, path):
        out = out.checkpoint(eager=True)
    overwrite_sink(out, path, fmt, partition_by)
    return table_scan(spark, path, fmt)


def table_row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """Global ``COUNT(*)`` as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias(name))
