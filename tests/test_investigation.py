"""Investigation searches on small made-up tables with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaultline.operators import investigation

TXN = "transaction_id string, account_id string, txn_ts timestamp, amount double"


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def test_further_rules_are_flagged_and_counted(spark):
    txns = spark.createDataFrame([("a", "x", at(0), 1.0), ("b", "x", at(30), 2.0), (None, "x", at(31, 3), 3.0), ("c", None, at(90), 4.0)], TXN)
    flags = txns.select("transaction_id", F.lit(1).alias("flag_old"), F.lit(1).alias("rules_fired"))
    rules = investigation.trial_rules() | {"large": F.col("amount") >= 3}
    out = investigation.add_rules(flags, investigation.with_idle_since(txns), rules)
    rows = {r.transaction_id: (r.flag_night, r.flag_dormant_wakeup, r.flag_large, r.rules_fired) for r in out.collect()}
    assert rows == {"a": (0, 0, 0, 1), "b": (0, 1, 0, 2), None: (1, 0, 1, 3), "c": (0, 0, 1, 2)}


def test_a_rule_that_flags_nothing_is_reported(spark):
    flags = spark.createDataFrame([("a", 0, 0)], "transaction_id string, flag_never int, rules_fired int")
    labels = spark.createDataFrame([("a", 1)], "transaction_id string, fraud_label int")
    assert [tuple(r) for r in investigation.rule_trial(flags, labels, ["never"]).collect()] == [("never", 0, 0, 0, 0, None, 0)]


def test_rings_follow_chains_of_devices(spark):
    # Made-up logins: d1 links p and q, d2 links q and r; s only succeeds, t has a device of its own.
    rows = [("d1", "q", False), ("d1", "p", False), ("d2", "q", False), ("d2", "r", False), ("d2", "r", True), ("d1", "s", True), ("d3", "t", False), ("d1", "p", None)]
    logins = spark.createDataFrame(rows, "device_id string, customer_id string, success boolean")
    found = sorted(tuple(r) for r in investigation.login_attack_rings(logins).collect())
    assert found == [("p", "p", 3, 1, 0), ("q", "p", 3, 2, 0), ("r", "p", 3, 1, 1)]
