"""The lasting layer store: replaced rows, kept columns, reuse while the landed files stay the same."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vaultline.plans import jobs
from vaultline.plans.layers import Layers
from vaultline.session import new_run_dir
from vaultline.sources.versions import VersionedTables


def test_replacing_keeps_old_columns_and_frames_already_read(spark):
    tables = VersionedTables(spark, os.path.join(new_run_dir(spark, "test"), "store"))
    assert tables.current("t") is None
    first = tables.replace("t", spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string"))
    second = tables.replace("t", spark.createDataFrame([(3, 0.5)], "a int, c double"))
    assert second.columns == ["a", "b", "c"]
    assert [tuple(r) for r in second.collect()] == [(3, None, 0.5)]
    assert first.count() == 2


def test_an_unfinished_version_does_not_count(spark):
    tables = VersionedTables(spark, os.path.join(new_run_dir(spark, "test"), "store"))
    tables.replace("t", spark.range(2), "aa")
    spark.range(5).write.parquet(tables.begin("t", "bb"))
    assert spark.read.parquet(tables.current("t")).count() == 2
    assert tables.current("t", "aa") and tables.current("t", "bb") is None
    assert tables.replace("t", spark.range(3)).count() == 3


@pytest.fixture
def landed(sf0001, tmp_path) -> str:
    """A private copy of the smallest sample folder, whose files a test may change."""
    for name in os.listdir(sf0001):
        if name.startswith("bank_") or name in ("logins.parquet", "fraud_labels.parquet"):
            shutil.copyfile(os.path.join(sf0001, name), tmp_path / name)
    return str(tmp_path)


def test_layers_are_reused_until_landed_files_change(spark, landed):
    built = Layers(spark, landed).gold()
    again = Layers(spark, landed)
    assert again.gold().inputFiles() == built.inputFiles()
    assert jobs.gold_fact_transactions(spark, landed).inputFiles() != built.inputFiles()

    before = Layers(spark, landed).transactions().count()
    path = os.path.join(landed, "bank_txns.parquet")
    txns = pq.read_table(path)
    added = txns.slice(0, 1).set_column(txns.schema.get_field_index("transaction_id"), "transaction_id", pa.array(["made-up-id"]))
    pq.write_table(pa.concat_tables([txns, added.cast(txns.schema)]), path)
    assert Layers(spark, landed).transactions().count() == before + 1
    assert Layers(spark, landed).gold().where("transaction_id = 'made-up-id'").count() == 1


def test_scoring_loads_the_stored_model(spark, landed, monkeypatch):
    jobs.fraud_predictions(spark, landed)
    monkeypatch.setattr(jobs, "train_fraud_model", lambda layers: pytest.fail("trained again"))
    assert jobs.score_all_transactions(spark, landed).count() == Layers(spark, landed).gold().count()


def test_a_source_that_arrives_later_gets_its_schema(spark, tmp_path):
    landing = "file_name string, source string, arrived_at timestamp, content string"
    path = str(tmp_path / "landing_files.parquet")
    first, second = ("a1", "account", dt.datetime(2025, 1, 1), "x,y\n"), ("c1", "customer", dt.datetime(2025, 1, 2), "p,q\n")
    spark.createDataFrame([first], landing).write.parquet(path)
    assert [r.column_name for r in jobs.bronze_schema_pin(spark, str(tmp_path)).orderBy("position").collect()] == ["x", "y"]
    spark.createDataFrame([second, ("a0", "account", dt.datetime(2024, 1, 1), "other\n")], landing).write.mode("append").parquet(path)
    found = jobs.bronze_schema_pin(spark, str(tmp_path)).orderBy("source", "position").collect()
    assert [(r.source, r.column_name) for r in found] == [("account", "x"), ("account", "y"), ("customer", "p"), ("customer", "q")]
