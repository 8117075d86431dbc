"""Operator behaviour on small made-up tables: dedup, gold joins, the high-value rule, signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaultline.operators import facts, signals
from vaultline.operators import dedup
from vaultline.operators.cleaning import clean_stored_transactions, clean_transactions
from vaultline.operators.dedup import any_per_key, latest_per_key

TXN_SCHEMA = "transaction_id string, account_id string, txn_date string, amount string, txn_type string, ingested_at timestamp"


def _ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, minute)


def test_dedup_keeps_latest_and_one_null_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 3, "new"), ("a", 2, "mid"), (None, 1, "x"), (None, 5, "y"), ("b", None, "z")],
        "k string, t int, v string",
    )
    out = {r["k"]: r["v"] for r in latest_per_key(df, "k", F.col("t")).collect()}
    assert out == {"a": "new", None: "y", "b": "z"}
    assert any_per_key(df, "k").count() == 3


def test_dedup_is_independent_of_partitioning(spark):
    rows = [("k%d" % (i % 7), i % 3, "v%d" % i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    a = sorted(latest_per_key(df, "k", F.col("t")).collect())
    b = sorted(latest_per_key(df.repartition(13), "k", F.col("t")).collect())
    assert a == b


def test_cleaning_a_stored_table_moves_only_resent_transactions(spark, monkeypatch):
    rows = [(f"T{i % 90}" if i % 11 else None, f"A{i % 4}", "2025-01-01", str(i), " Debit", _ts(1, i % 5)) for i in range(100)]
    txns = spark.createDataFrame(spark.sparkContext.parallelize(rows, 5), TXN_SCHEMA)
    cleaned = clean_stored_transactions(txns)
    assert sorted(cleaned.collect(), key=str) == sorted(clean_transactions(txns).collect(), key=str)

    where = lambda df: {r[0]: r[1] for r in df.select("transaction_id", F.spark_partition_id()).collect()}
    before, after = where(txns), where(cleaned)
    once = [f"T{i}" for i in range(10, 90) if i % 11]
    assert {k: after[k] for k in once} == {k: before[k] for k in once}

    monkeypatch.setattr(dedup, "BROADCAST_HASHES", 0)
    assert sorted(clean_stored_transactions(txns).collect(), key=str) == sorted(cleaned.collect(), key=str)


def _gold(spark, amounts, account="A1"):
    txns = spark.createDataFrame(
        [(f"T{i}", account, "2025-01-01", a, "debit", _ts(1)) for i, a in enumerate(amounts)], TXN_SCHEMA
    )
    accounts = spark.createDataFrame([("A1", "C1", "savings", "active")], "account_id string, customer_id string, account_type string, status string")
    customers = spark.createDataFrame([("C1", dt.date(1990, 1, 1), "low")], "customer_id string, dob date, risk_category string")
    return facts.gold_fact(clean_transactions(txns), accounts, customers)


def test_high_value_needs_more_than_five_amounts(spark):
    six = _gold(spark, ["10", "10", "10", "10", "10", "1000"])
    assert [r["amount"] for r in six.where("is_high_value = 1").collect()] == [1000.0]
    five = _gold(spark, ["10", "10", "10", "10", "1000"])
    assert five.where("is_high_value = 1").count() == 0


def test_high_value_is_zero_for_nulls_and_single_amounts(spark):
    assert _gold(spark, ["10"]).where("is_high_value = 1").count() == 0
    g = _gold(spark, ["10", "10", "N/A"])
    assert g.where("is_high_value = 1").count() == 0
    assert g.where("amount IS NULL").first()["txn_count"] == 3


def test_gold_keeps_orphans_and_null_accounts(spark):
    txns = spark.createDataFrame(
        [("T1", "A1", "2025-01-01", "5", "debit", _ts(1)), ("T2", "AX", "2025-01-01", "7", "debit", _ts(1)),
         ("T3", "A2", "2025-01-01", "9", "debit", _ts(1)), ("T4", None, "2025-01-01", "9", "debit", _ts(1))],
        TXN_SCHEMA,
    )
    accounts = spark.createDataFrame(
        [("A1", "C1", "savings", "active"), ("A2", "C9", "loan", "closed")],
        "account_id string, customer_id string, account_type string, status string",
    )
    customers = spark.createDataFrame([("C1", None, "low")], "customer_id string, dob date, risk_category string")
    gold = {r["transaction_id"]: r for r in facts.gold_fact(clean_transactions(txns), accounts, customers).collect()}
    assert gold["T1"]["customer_id"] == "C1"
    assert gold["T2"]["customer_id"] is None and gold["T2"]["account_type"] is None
    assert gold["T3"]["customer_id"] is None and gold["T3"]["account_type"] == "loan"
    assert gold["T4"]["avg_txn_amount"] is None and gold["T4"]["is_high_value"] == 0
    assert list(facts.gold_fact(clean_transactions(txns), accounts, customers).columns) == facts.GOLD_COLUMNS


def test_failed_login_burst_counts_trailing_day(spark):
    base = dt.datetime(2025, 1, 1, 23, 0)
    hours = [0, 1, 2, 30, 50, 51, 52]
    rows = [(f"L{i}", "C1", base + dt.timedelta(hours=h), False) for i, h in enumerate(hours)]
    rows += [("S1", "C1", base + dt.timedelta(hours=3), True), ("N1", "C1", base + dt.timedelta(hours=3), None)]
    logins = spark.createDataFrame(rows, "login_id string, customer_id string, login_ts timestamp, success boolean")
    out = {r["login_id"]: r["failures_24h"] for r in signals.failed_login_burst(logins).collect()}
    assert out == {"L2": 3, "L5": 3, "L6": 4}


def test_trailing_window_spans_bucket_edges(spark):
    base = dt.datetime(2025, 1, 1, 23, 59)
    rows = [(f"L{i}", "C1", base + dt.timedelta(minutes=m), False) for i, m in enumerate([0, 1, 2])]
    rows.append(("L9", "C1", base + dt.timedelta(hours=24), False))
    logins = spark.createDataFrame(rows, "login_id string, customer_id string, login_ts timestamp, success boolean")
    out = {r["login_id"]: r["failures_24h"] for r in signals.failed_login_burst(logins).collect()}
    assert out == {"L2": 3, "L9": 4}


def test_frequency_spike_counts_idle_days(spark):
    rows = [(f"T{i}", "A1", "2025-01-10", "1", "debit", _ts(10)) for i in range(3)]
    rows += [("P1", "A1", "2025-01-05", "1", "debit", _ts(5)), ("P2", "A1", "2025-01-02", "1", "debit", _ts(2))]
    txns = clean_transactions(spark.createDataFrame(rows, TXN_SCHEMA))
    out = signals.frequency_spike(txns).collect()
    assert [(r["txn_date"], r["txn_count"]) for r in out] == [(dt.date(2025, 1, 10), 3)]
    assert abs(out[0]["prior_daily_mean"] - 1 / 7) < 1e-12


def test_unusual_country_needs_history(spark):
    rows = [(f"T{i}", "A1", _ts(1, i), "us") for i in range(5)]
    rows += [("T5", "A1", _ts(2), " GB "), ("T6", "A1", _ts(3), "gb"), ("T7", "A1", _ts(4), ""), ("T8", "A2", _ts(1), "FR")]
    txns = spark.createDataFrame(rows, "transaction_id string, account_id string, txn_ts timestamp, country string")
    out = [(r["transaction_id"], r["country"], r["prior_txn_count"]) for r in signals.unusual_country(txns).collect()]
    assert out == [("T5", "GB", 5)]


def test_unusual_country_orders_same_day_rows(spark):
    rows = [(f"T{i}", "A1", _ts(1, 0, i), "US") for i in range(6)] + [("T9", "A1", _ts(1, 0, 10), "DE"), ("T8", "A1", _ts(1, 0, 10), "FR")]
    txns = spark.createDataFrame(rows, "transaction_id string, account_id string, txn_ts timestamp, country string")
    out = sorted((r["transaction_id"], r["prior_txn_count"]) for r in signals.unusual_country(txns).collect())
    assert out == [("T8", 6), ("T9", 7)]


def test_takeover_window(spark):
    base = dt.datetime(2025, 1, 1, 10)
    logins = spark.createDataFrame(
        [("F1", "C1", base, False), ("F2", "C1", base + dt.timedelta(minutes=1), False),
         ("F3", "C1", base + dt.timedelta(minutes=2), False), ("S1", "C1", base + dt.timedelta(minutes=3), True)],
        "login_id string, customer_id string, login_ts timestamp, success boolean",
    )
    txns = spark.createDataFrame(
        [("T1", "A1", base + dt.timedelta(hours=5), 1.0), ("T2", "A1", base + dt.timedelta(hours=30), 2.0),
         ("T3", "A1", base, 3.0)],
        "transaction_id string, account_id string, txn_ts timestamp, amount double",
    )
    accounts = spark.createDataFrame([("A1", "C1")], "account_id string, customer_id string")
    out = signals.account_takeover_pattern(logins, txns, accounts).collect()
    assert [(r["login_id"], r["transaction_id"], r["failures_before"]) for r in out] == [("S1", "T1", 3)]


def test_apply_rules_counts_flags(spark):
    df = spark.createDataFrame([(1, None), (5, 3), (None, 9)], "a int, b int")
    out = signals.apply_rules(df, {"big_a": F.col("a") > 2, "big_b": F.col("b") > 2}).orderBy("b").collect()
    assert [(r["big_a"], r["big_b"], r["rules_fired"]) for r in out] == [(0, 0, 0), (1, 1, 2), (0, 1, 1)]


def test_trailing_count_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    base = dt.datetime(2025, 3, 1)
    day = 86_400

    def near_edges():
        # Made-up event times clustered on day and minute boundaries.
        anchor = rng.choice([0, day, 2 * day, 3 * day]) + rng.choice([0, 60, 59, 61, -1, 1])
        return base + dt.timedelta(seconds=anchor + rng.randint(-90, 90), microseconds=rng.choice([0, 1, 999_999]))

    events = [(rng.choice(["K1", "K2"]), near_edges()) for _ in range(300)]
    probes = [(f"P{i}", rng.choice(["K1", "K2", "K3"]), near_edges()) for i in range(120)]
    ev = spark.createDataFrame(events, "k string, ts timestamp")
    pr = spark.createDataFrame(probes, "pid string, k string, ts timestamp")
    width = dt.timedelta(hours=24)
    for inclusive in (True, False):
        got = signals.count_in_trailing_window(pr, ev, "k", "ts", "ts", 24 * signals.HOUR_US, "n", include_upper=inclusive)
        got = {r["pid"]: r["n"] for r in got.collect()}
        for pid, k, t in probes:
            want = sum(1 for ek, et in events if ek == k and t - width <= et and (et <= t if inclusive else et < t))
            assert got[pid] == want, (pid, inclusive)


def test_gold_does_not_depend_on_partitioning(spark, sf001):
    from vaultline.operators.cleaning import clean_accounts, clean_customers
    from vaultline.sources.tables import read_landed

    txns = read_landed(spark, sf001, "bank_txns")
    accounts = clean_accounts(read_landed(spark, sf001, "bank_accounts"))
    customers = clean_customers(read_landed(spark, sf001, "bank_customers"))
    a = facts.gold_fact(clean_transactions(txns), accounts, customers)
    b = facts.gold_fact(clean_transactions(txns.repartition(11)), accounts.repartition(3), customers.repartition(5))

    def key(df):
        return sorted(
            (tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()),
            key=lambda t: tuple(str(x) for x in t),
        )

    assert key(a) == key(b)


def test_amount_velocity_sums_only_around_hours_that_can_exceed(spark, monkeypatch):
    # Account A spends 1 an hour for ten hours, then 40 within half an hour across a full hour; B stays quiet.
    rows = [(f"{a}{h}", a, _ts(1, h), 1.0) for a in "AB" for h in range(10)]
    rows += [(f"X{i}", "A", _ts(1, 11, 45) + dt.timedelta(minutes=10 * i), 10.0) for i in range(4)]
    txns = spark.createDataFrame([*rows, ("N", None, _ts(1), 9.0)], "transaction_id string, account_id string, txn_ts timestamp, amount double")
    judged, count = [], signals.count_in_trailing_window

    def counting(probes, events, *args, **kwargs):
        judged.append({r["transaction_id"] for r in events.select("transaction_id").collect()})
        return count(probes, events, *args, **kwargs)

    monkeypatch.setattr(signals, "count_in_trailing_window", counting)
    found = {r["transaction_id"]: (r["trailing_amount"], r["trailing_count"], r["mean_hourly_amount"]) for r in signals.amount_velocity(txns).collect()}
    assert found == {"X2": (30.0, 3, 50 / 12), "X3": (40.0, 4, 50 / 12)}
    assert judged and all(ids == {"X0", "X1", "X2", "X3"} for ids in judged)
