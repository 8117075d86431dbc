"""Lasting tables that are replaced in one step.

Every write makes a new folder ``<root>/<table>/<number>-<stamp>-<random>``
and ends it with a marker file.  The finished version with the highest
number is the table.  So a write that fails changes nothing, a reader never
sees half a table, and a DataFrame read from an older version stays readable.

Old versions are not deleted here.  Let the storage expire version folders
older than the longest job, except the newest finished one of each table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from vaultline.sources.tables import folder_names, merged_schema_frame, path_exists, table_scan, write_text

FINISHED = "_finished"


class VersionedTables:
    """The tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def finished(self, table: str) -> Iterator[str]:
        """Paths of all finished versions, newest first."""
        folder = os.path.join(self.root, table)
        for name in sorted(folder_names(self.spark, folder), reverse=True):
            if path_exists(self.spark, os.path.join(folder, name, FINISHED)):
                yield os.path.join(folder, name)

    def current(self, table: str, stamp: str | None = None) -> str | None:
        """Path of the newest finished version, or None; also None if ``stamp`` is given and differs from the version's."""
        path = next(self.finished(table), None)
        return path if path and stamp in (None, os.path.basename(path).split("-")[1]) else None

    def begin(self, table: str, stamp: str = "") -> str:
        """Path for a new version; it counts once :meth:`finish` is called."""
        folder = os.path.join(self.root, table)
        last = max((int(name.split("-")[0]) for name in folder_names(self.spark, folder)), default=0)
        return os.path.join(folder, f"{last + 1:08d}-{stamp}-{uuid.uuid4().hex[:8]}")

    def finish(self, path: str) -> None:
        write_text(self.spark, os.path.join(path, FINISHED), "")

    def replace(self, table: str, df: DataFrame, stamp: str = "") -> DataFrame:
        """Replace all rows; the columns become those stored so far, then the new ones of ``df``."""
        old, path = self.current(table), self.begin(table, stamp)
        (merged_schema_frame(self.spark, df, old) if old else df).write.parquet(path)
        self.finish(path)
        return table_scan(self.spark, path)
