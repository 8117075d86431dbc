"""Account-takeover alerts raised while logins and transactions stream in.

Both streams feed one log of events, kept by the day they happened.  A
micro-batch adds its events and judges the customers it touches again, with
the batch signal (:func:`vaultline.operators.signals.account_takeover_pattern`)
over the part of the log that may still change; so an alert comes with the
last of its events, whichever that is, and late failures and corrected
transactions show in alerts already raised.

An event counts only if it arrives within ``LATENESS`` of its own time.  Once
both streams have passed a day by that much, nothing that counts can match it
any more: its part of the log is never read again and may be expired by the
storage, and alerts from that time stay as they are, unless their transaction
is corrected.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.parsing import parse_amount, utc_date
from vaultline.operators import signals
from vaultline.operators.dedup import latest_per_key
from vaultline.sources.keyed import KeyedTable
from vaultline.sources.tables import folder_names, path_exists, read_text, write_text
from vaultline.streaming.signals import run_batches

LATENESS = dt.timedelta(days=14)
EVENTS = "kind string, id string, owner string, ts timestamp, success boolean, amount double, ingested_at timestamp"
ALERTS = (
    "login_id string, customer_id string, login_ts timestamp, failures_before bigint, "
    "transaction_id string, account_id string, txn_ts timestamp, amount double"
)
DAY_US = 24 * signals.HOUR_US


def _known(key: str) -> Column:
    """A transaction id that can be compared: NULL, which stands for one transaction, has a value too."""
    return F.coalesce(F.concat(F.lit("="), F.col(key)), F.lit(""))


def takeover_events(logins: DataFrame, txns: DataFrame) -> DataFrame:
    """Logins and transactions as rows of one kind; ``owner`` is the customer of a login, the account of a transaction."""
    one = logins.select(
        F.lit("login").alias("kind"), F.col("login_id").alias("id"), F.col("customer_id").alias("owner"), F.col("login_ts").alias("ts"),
        "success", F.lit(None).cast("double").alias("amount"), "ingested_at",
    )
    other = txns.select(
        F.lit("txn").alias("kind"), F.col("transaction_id").alias("id"), F.col("account_id").alias("owner"), F.col("txn_ts").alias("ts"),
        F.lit(None).cast("boolean").alias("success"), parse_amount(F.col("amount")).alias("amount"), "ingested_at",
    )
    delay = F.unix_micros("ingested_at") - F.unix_micros("ts")
    return one.union(other).where(delay.between(0, LATENESS // dt.timedelta(microseconds=1)))


class TakeoverWatch:
    """The event log, the progress of both streams and the alert table, in one work folder."""

    def __init__(self, spark: SparkSession, work_dir: str, accounts: DataFrame):
        self.spark, self.log, self.progress = spark, os.path.join(work_dir, "events"), os.path.join(work_dir, "progress")
        self.accounts = accounts.select("account_id", "customer_id")
        self.alerts = KeyedTable(spark, os.path.join(work_dir, "alerts"), ["login_id", "transaction_id"], bucket_col="customer_id")

    def _seen(self, batch_id: int) -> dict[str, int]:
        """Latest arrival in each stream up to a micro-batch, in microseconds."""
        path = os.path.join(self.progress, f"{batch_id}.json")
        return json.loads(read_text(self.spark, path)) if path_exists(self.spark, path) else {}

    def _events(self, since: dt.date | None) -> DataFrame:
        days = [d for d in folder_names(self.spark, self.log) if d.startswith("day=") and (since is None or d[4:] >= since.isoformat())]
        reader = self.spark.read.schema(EVENTS).option("basePath", self.log)
        return reader.parquet(*[os.path.join(self.log, d) for d in days]) if days else self.spark.createDataFrame([], EVENTS)

    def _found(self, events: DataFrame, touched: DataFrame) -> DataFrame:
        """The touched customers' alerts, by the events given."""
        logins = events.where("kind = 'login'").select(F.col("id").alias("login_id"), F.col("owner").alias("customer_id"), F.col("ts").alias("login_ts"), "success", "ingested_at")
        logins = signals.current_logins(logins.join(touched, "customer_id", "left_semi"))
        txns = events.where("kind = 'txn'").select(F.col("id").alias("transaction_id"), F.col("owner").alias("account_id"), F.col("ts").alias("txn_ts"), "amount", "ingested_at")
        accounts = self.accounts.join(touched, "customer_id", "left_semi")
        found = signals.account_takeover_pattern(logins, txns.join(accounts, "account_id", "left_semi"), accounts)
        # The log has every version of a transaction; only the newest one, whosever it is now, may raise alerts.
        found = found.checkpoint(eager=True)
        named = txns.withColumn("_key", _known("transaction_id")).join(found.select(_known("transaction_id").alias("_key")), "_key", "left_semi")
        newest = latest_per_key(named, "_key", F.col("ingested_at")).drop("ingested_at", "_key")
        same = [found[c].eqNullSafe(newest[c]) for c in newest.columns]
        return found.join(newest, same, "left_semi").distinct()

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of events; doing it again after a failure changes nothing."""
        dated = batch.withColumns({"day": utc_date("ts"), "batch_id": F.lit(batch_id)}).repartition("day")
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.log)
        seen = self._seen(batch_id - 1)
        now = {r.kind: r.us for r in batch.groupBy("kind").agg(F.max(F.unix_micros("ingested_at")).alias("us")).collect()}
        write_text(self.spark, os.path.join(self.progress, f"{batch_id}.json"), json.dumps({k: max(seen.get(k, 0), now.get(k, 0)) for k in {*seen, *now}}))

        # Events before this time have all come; alerts of logins a day older can't change, and need events of two days before.
        complete = min(seen["login"], seen["txn"]) - LATENESS // dt.timedelta(microseconds=1) if len(seen) == 2 else None
        since = None if complete is None else dt.datetime.fromtimestamp((complete - 2 * DAY_US) // 1_000_000, dt.timezone.utc).date()
        final = F.lit(False) if complete is None else F.unix_micros("login_ts") < complete - DAY_US

        txns = batch.where("kind = 'txn'")
        stored = self.alerts.read() if self.alerts.exists() else self.spark.createDataFrame([], ALERTS)
        renewed = txns.select(_known("id").alias("_key")).distinct()
        touched = (
            batch.where("kind = 'login'").select(F.col("owner").alias("customer_id"))
            .union(txns.join(self.accounts, txns.owner == self.accounts.account_id).select("customer_id"))
            .union(stored.withColumn("_key", _known("transaction_id")).join(renewed, "_key", "left_semi").select("customer_id"))
            .where("customer_id is not null").distinct().checkpoint(eager=True)
        )
        kept = stored.where(final).join(touched, "customer_id", "left_semi").withColumn("_key", _known("transaction_id")).join(renewed, "_key", "left_anti")
        found = self._found(self._events(since), touched).where(~final)
        self.alerts.replace_groups(kept.select(*found.columns).unionByName(found), touched)


def account_takeover_alerts(spark: SparkSession, logins: DataFrame, txns: DataFrame, accounts: DataFrame, work_dir: str, checkpoint: str) -> DataFrame:
    """Keep the table of account-takeover alerts current from two streams; returns it once both are read.

    ``accounts`` is the stored account table.  The result equals the batch
    signal over the rows that arrived in time, in whatever order within that.
    """
    watch = TakeoverWatch(spark, work_dir, accounts)
    run_batches(takeover_events(logins, txns), watch.update, checkpoint)
    return watch.alerts.read() if watch.alerts.exists() else spark.createDataFrame([], ALERTS)
