"""Streamed activity sessions on made-up transactions: late rows join sessions, repeats change nothing."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from vaultline.session import new_run_dir
from vaultline.streaming import sessions

TXN = "transaction_id string, account_id string, txn_ts timestamp, amount string, country string"


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


class Feed:
    def __init__(self, spark):
        self.spark, self.run = spark, new_run_dir(spark, "test-sessions")

    def step(self, rows):
        feed = os.path.join(self.run, "feed")
        self.spark.createDataFrame(rows, TXN).coalesce(1).write.mode("append").parquet(feed)
        out = sessions.activity_sessions(self.spark, self.spark.readStream.schema(TXN).parquet(feed), self.run, os.path.join(self.run, "checkpoint"))
        start = at(0).replace(tzinfo=None)
        minute = lambda t: (t.replace(tzinfo=None) - start).total_seconds() / 60
        return sorted((r.account_id, minute(r.session_start), minute(r.session_end), r.txn_count, r.total_amount, r.countries) for r in out.collect())


def test_a_late_row_joins_two_sessions(spark):
    feed = Feed(spark)
    assert feed.step([("1", "A", at(0), "5", "ES"), ("2", "A", at(100), "x", " es"), ("3", None, at(1), "1", "ES"), ("4", "A", None, "1", "ES")]) == [("A", 0, 0, 1, 5.0, 1), ("A", 100, 100, 1, None, 1)]
    assert feed.step([("5", "A", at(50), "1,000", "FR"), ("6", "B", at(50), "1", "")]) == [("A", 0, 100, 3, 1005.0, 2), ("B", 50, 50, 1, 1.0, 0)]
    # Exactly an hour is a pause.
    assert feed.step([("7", "A", at(160), "1", None)])[:2] == [("A", 0, 100, 3, 1005.0, 2), ("A", 160, 160, 1, 1.0, 0)]


def test_sessions_do_not_depend_on_the_order_of_arrival(spark):
    rng = random.Random(1)
    rows = [(str(i), rng.choice("AB"), at(rng.randrange(6000)), "1", rng.choice(["ES", "FR", "DE"])) for i in range(150)]
    once, feed = Feed(spark).step(rows), Feed(spark)
    rng.shuffle(rows)
    for part in (rows[:40], rows[40:45], rows[45:]):
        split = feed.step(part)
    assert split == once and sum(r[3] for r in once) == 150 and len(once) > 10


def test_no_transactions(spark):
    assert Feed(spark).step([]) == []
