"""Layer tables: schema-merging overwrite, retries, keyed merges."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from vaultline.session import new_run_dir
from vaultline.sources.tables import overwrite_merge_schema, sql_path_scan, table_scan_retry


def test_overwrite_keeps_old_columns(spark):
    path = os.path.join(new_run_dir(spark, "test"), "t")
    overwrite_merge_schema(spark, spark.createDataFrame([(1, "x")], "a int, b string"), path)
    out = overwrite_merge_schema(spark, spark.createDataFrame([(2, 3.5)], "a int, c double"), path)
    assert out.columns == ["a", "b", "c"]
    assert [tuple(r) for r in out.collect()] == [(2, None, 3.5)]
    assert sql_path_scan(spark, path).count() == 1


def test_overwrite_rejects_type_change(spark):
    path = os.path.join(new_run_dir(spark, "test"), "t")
    overwrite_merge_schema(spark, spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(ValueError, match="column 'a'"):
        overwrite_merge_schema(spark, spark.createDataFrame([("x",)], "a string"), path)


def test_overwrite_of_a_table_read_by_the_same_job(spark):
    path = os.path.join(new_run_dir(spark, "test"), "t")
    stored = overwrite_merge_schema(spark, spark.createDataFrame([(1,), (2,)], "a int"), path)
    again = overwrite_merge_schema(spark, stored.withColumn("a", F.col("a") * 10), path)
    assert sorted(r["a"] for r in again.collect()) == [10, 20]


def test_retry_gives_up_after_three_attempts(spark):
    missing = os.path.join(new_run_dir(spark, "test"), "absent")
    with pytest.raises(AnalysisException):
        table_scan_retry(spark, missing, retries=3, delay=0.01)
