"""Streamed account-takeover alerts on made-up logins and transactions, a micro-batch for each file."""

from __future__ import annotations

import datetime as dt
import os

from vaultline.session import new_run_dir
from vaultline.streaming import takeover

LOGIN = "login_id string, customer_id string, login_ts timestamp, success boolean, ingested_at timestamp"
TXN = "transaction_id string, account_id string, txn_ts timestamp, amount string, ingested_at timestamp"


def at(hours: float) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


class Feed:
    """Two folders read as streams; every step adds a file to each and runs the watch."""

    def __init__(self, spark):
        self.spark, self.run, self.steps = spark, new_run_dir(spark, "test-takeover"), 0
        self.accounts = spark.createDataFrame([("A1", "C1"), ("A2", "C2"), ("A3", "C1")], "account_id string, customer_id string")

    def step(self, logins=(), txns=()) -> dict:
        self.steps += 1
        for name, rows, schema in (("logins", logins, LOGIN), ("txns", txns, TXN)):
            self.spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(os.path.join(self.run, name))
        stream = lambda name, schema: self.spark.readStream.schema(schema).parquet(os.path.join(self.run, name))
        out = takeover.account_takeover_alerts(self.spark, stream("logins", LOGIN), stream("txns", TXN), self.accounts, self.run, os.path.join(self.run, "checkpoint"))
        return {(r.login_id, r.transaction_id): (r.failures_before, r.amount) for r in out.collect()}


def failures(n: int, hour: float, come: float | None = None, customer: str = "C1") -> list[tuple]:
    return [(f"{customer}f{hour}-{i}", customer, at(hour + i / 60), False, at((hour if come is None else come) + i / 60)) for i in range(n)]


def test_alerts_come_with_the_last_event_and_follow_corrections(spark):
    feed = Feed(spark)
    login = ("ok", "C1", at(2), True, at(2))
    assert feed.step(failures(2, 1), [("T1", "A1", at(3), "10", at(3)), (None, "A3", at(4), "7", at(4))]) == {}
    assert feed.step([login]) == {}
    # The third failure comes last, twice, and raises both alerts.
    late = failures(1, 0.5, come=30)
    assert feed.step(late + late) == {("ok", "T1"): (3, 10.0), ("ok", None): (3, 7.0)}
    # A further one only changes their count; a corrected amount replaces the old one.
    assert feed.step(failures(1, 0.2, come=31), [("T1", "A1", at(3), "1,250.5", at(31))]) == {("ok", "T1"): (4, 1250.5), ("ok", None): (4, 7.0)}
    # The transaction was another customer's; a row later than 14 days doesn't count.
    assert feed.step([], [("T1", "A2", at(3), "1", at(32)), (None, "A2", at(4), "1", at(4 + 14 * 24 + 1))]) == {("ok", None): (4, 7.0)}
    assert feed.step() == {("ok", None): (4, 7.0)}


def test_old_alerts_stay_without_their_events(spark):
    feed, month = Feed(spark), 30 * 24
    feed.step([*failures(3, 1), ("ok", "C1", at(2), True, at(2))], [("T1", "A1", at(3), "10", at(3)), ("T2", "A1", at(3), "20", at(3))])
    feed.step(failures(3, month), [("T8", "A1", at(month), "1", at(month))])
    old = {("ok", "T1"): (3, 10.0), ("ok", "T2"): (3, 20.0)}
    assert feed.step([("new", "C1", at(month + 1), True, at(month + 1))], [("T9", "A3", at(month + 2), "5", at(month + 2))]) == {**old, ("new", "T9"): (3, 5.0)}
    # A correction moves T2 to another day, long after the events around it were given up.
    assert feed.step([], [("T2", "A1", at(month + 90), "20", at(month + 90))]) == {("ok", "T1"): (3, 10.0), ("new", "T9"): (3, 5.0)}


def test_a_repeated_micro_batch_changes_nothing(spark):
    feed = Feed(spark)
    watch = takeover.TakeoverWatch(spark, feed.run, feed.accounts)
    logins = spark.createDataFrame([*failures(3, 1), ("ok", "C1", at(2), True, at(2))], LOGIN)
    txns = spark.createDataFrame([("T1", "A1", at(3), "10", at(3))], TXN)
    for batch_id, events in enumerate([takeover.takeover_events(logins, txns.limit(0)), *[takeover.takeover_events(logins.limit(0), txns)] * 2]):
        watch.update(events, min(batch_id, 1))
        watch.update(events, min(batch_id, 1))
    assert [(r.login_id, r.transaction_id, r.failures_before) for r in watch.alerts.read().collect()] == [("ok", "T1", 3)]


def test_empty_streams(spark):
    assert Feed(spark).step() == {}
