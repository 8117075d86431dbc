"""Cases that ordinary rows do not show: equal amounts, NULL ids, changed settings, repeated names."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from vaultline.operators import facts, reports, signals
from vaultline.operators.ranking import global_row_number
from vaultline.session import WORK_SETTING, new_run_dir
from vaultline.sources.tables import overwrite_sink

DAY = datetime(2025, 3, 1, 12)


def test_ranks_have_no_gaps_when_ranges_are_sampled(spark):
    n = 60_000
    rows = spark.range(n, numPartitions=12).select(F.xxhash64("id").alias("v"), "id", F.repeat(F.lit("x"), 200).alias("wide"))
    ranked = global_row_number(rows, [F.col("v"), F.col("id")], partitions=8).select("rank", "v").toPandas().sort_values("rank")
    assert ranked["rank"].tolist() == list(range(1, n + 1)) and ranked["v"].is_monotonic_increasing


def test_equal_amounts_are_never_high(spark):
    df = spark.createDataFrame([(str(i), "a", 9.99) for i in range(10)], "transaction_id string, account_id string, amount double")
    gold = df.join(facts.account_features(df), "account_id")
    flag = facts.high_value_condition(F.col("amount"), F.col("avg_txn_amount"), F.col("stddev_txn_amount"))
    assert gold.where(flag).count() == 0


def test_a_transaction_without_id_gets_its_flags(spark):
    gold = spark.createDataFrame([(None, "a", DAY.date(), 0), ("t", "a", DAY.date(), 0)], "transaction_id string, account_id string, txn_date date, is_high_value int")
    txns = spark.createDataFrame([(None, "a", DAY), ("t", "a", DAY - timedelta(days=9))], "transaction_id string, account_id string, txn_ts timestamp")
    accounts = spark.createDataFrame([("a", "c")], "account_id string, customer_id string")
    bursts = spark.createDataFrame([("c", DAY - timedelta(hours=1))], "customer_id string, login_ts timestamp")
    spikes = spark.createDataFrame([], "account_id string, txn_date date")
    country = spark.createDataFrame([(None,)], "transaction_id string")
    flags = {r.transaction_id: r for r in signals.fraud_rule_flags(gold, txns, accounts, spikes, country, bursts).collect()}
    assert (flags[None].flag_unusual_country, flags[None].flag_failed_logins, flags[None].rules_fired) == (1, 1, 2)
    assert flags["t"].rules_fired == 0


def test_the_99th_percentile_of_lateness_is_exact(spark):
    rows = [(DAY, DAY + timedelta(seconds=7 * i)) for i in range(1, 251)]
    report = reports.late_arrival_report(spark.createDataFrame(rows, "txn_ts timestamp, ingested_at timestamp")).first()
    assert report.rows == 250 and report.p99_lateness_hours == pytest.approx(7 * 248 / 3600)


def test_overwrite_replaces_all_partitions(spark):
    path = new_run_dir(spark, "overwrite-test") + "/table"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    overwrite_sink(rows, path, partition_by=["p"])
    overwrite_sink(rows.where("p = 'b'"), path, partition_by=["p"])
    assert [r.v for r in spark.read.parquet(path).collect()] == [2]


def test_a_local_session_needs_no_settings(spark):
    assert new_run_dir(spark, "any")
    assert spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORK_SETTING, None)
