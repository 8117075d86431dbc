"""Silver and gold layers built from the landed source tables.

The layers of a landed folder are kept in a lasting store under the work
root.  A job that needs a layer reads the stored one while the landed files
behind it are unchanged, and otherwise builds it anew; the jobs that refresh
a layer always build it.  A build replaces all rows and keeps old columns.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vaultline import __version__
from vaultline.operators import cleaning, facts
from vaultline.session import work_root
from vaultline.sources.tables import files_stamp, landed_path, qualified, read_landed, table_scan
from vaultline.sources.versions import VersionedTables

# Landed table behind each silver table, and the cleaner that builds it.
SILVER_SOURCES = {
    "stg_customers": ("bank_customers", cleaning.clean_customers),
    "stg_accounts": ("bank_accounts", cleaning.clean_accounts),
    "stg_transactions": ("bank_txns", cleaning.clean_stored_transactions),
    "stg_clients": ("bank_details", cleaning.clean_clients),
}

GOLD_TABLE = "fact_transactions_gold"


GOLD_SOURCES = ["bank_txns", "bank_accounts", "bank_customers"]


def _digest(*parts: str) -> str:
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:16]


class Layers:
    """Builds, stores and serves the layers of one landed folder.

    ``landed_frames`` gives landed sources as frames instead; their layers
    are built once for each object.  ``work_dir`` names another store.
    """

    def __init__(
        self,
        spark: SparkSession,
        landed_root: str | None,
        work_dir: str | None = None,
        landed_frames: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.landed_root = landed_root
        self.versions = VersionedTables(
            spark, work_dir or os.path.join(work_root(spark), "vaultline-layers", _digest(qualified(spark, landed_root)))
        )
        self.landed_frames = dict(landed_frames or {})
        self._tables: dict[str, DataFrame] = {}
        self._stamps: dict[str, str] = {}

    def path(self, table: str) -> str:
        """Where the stored table's current version is; a missing table's path leads nowhere."""
        return self.versions.current(table) or os.path.join(self.versions.root, table)

    def landed(self, name: str) -> DataFrame:
        """A landed source: a frame given at construction, else the table in the landed folder."""
        if name in self.landed_frames:
            return self.landed_frames[name]
        return read_landed(self.spark, self.landed_root, name)

    def _stamp(self, sources: list[str]) -> str:
        """Names the state of landed sources and the library's version; empty for frames, whose state is unknown."""
        if any(s in self.landed_frames for s in sources):
            return ""
        for s in sources:
            if s not in self._stamps:
                self._stamps[s] = files_stamp(self.spark, landed_path(self.landed_root, s))
        return _digest(__version__, *[self._stamps[s] for s in sources])

    def write(self, table: str, df: DataFrame, stamp: str = "") -> DataFrame:
        """Replace a stored table and read it back."""
        self._tables[table] = self.versions.replace(table, df, stamp)
        return self._tables[table]

    def table(self, name: str, sources: list[str], build: Callable[[], DataFrame], refresh: bool = False) -> DataFrame:
        """A table derived from landed ``sources``: the stored one if it is up to date, else built; always built on ``refresh``."""
        if refresh or name not in self._tables:
            stamp = self._stamp(sources)
            stored = self.versions.current(name, stamp) if stamp and not refresh else None
            if stored is None:
                return self.write(name, build(), stamp)
            self._tables[name] = table_scan(self.spark, stored)
        return self._tables[name]

    def silver(self, table: str, refresh: bool = False) -> DataFrame:
        source, cleaner = SILVER_SOURCES[table]
        return self.table(table, [source], lambda: cleaner(self.landed(source)), refresh)

    def transactions(self) -> DataFrame:
        return self.silver("stg_transactions")

    def accounts(self) -> DataFrame:
        return self.silver("stg_accounts")

    def customers(self) -> DataFrame:
        return self.silver("stg_customers")

    def clients(self) -> DataFrame:
        return self.silver("stg_clients")

    def gold(self, refresh: bool = False) -> DataFrame:
        def build() -> DataFrame:
            return facts.gold_fact(self.transactions(), self.accounts(), self.customers())

        return self.table(GOLD_TABLE, GOLD_SOURCES, build, refresh)
