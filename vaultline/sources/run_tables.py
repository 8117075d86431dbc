"""Intermediate tables of one run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaultline.session import new_run_dir


class RunTables:
    """Parquet tables of one run, in a folder of its own under the shared work root.

    Writing an intermediate result ends its lineage: a lost executor costs
    the tasks it ran, not the steps before them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(self.root, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
