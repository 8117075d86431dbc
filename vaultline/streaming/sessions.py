"""Activity sessions of accounts, kept current while transactions stream in.

A session is kept as one row with its period and sums.  Rows that arrive are
first made into sessions of their own, and these are merged with the account's
stored ones, however late they come: sessions less than a pause apart become
one.  So neither the transactions of earlier micro-batches nor a time limit for
late ones is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.parsing import parse_amount
from vaultline.functions.text import normalize_country
from vaultline.operators.signals import HOUR_US, MINUTE_US
from vaultline.sources.keyed import BUCKET, KeyedTable, bucket_of
from vaultline.streaming.signals import run_batches

SESSIONS = "account_id string, session_start timestamp, session_end timestamp, txn_count bigint, total_amount double, countries bigint"


def _summed(groups) -> DataFrame:
    return groups.agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").alias("total_amount"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("used")))).alias("used"),
    )


def merge_sessions(parts: DataFrame, pause_us: int = HOUR_US) -> DataFrame:
    """Sessions (or parts of them) of each account, joined where less than a pause lies between two."""
    before = Window.partitionBy("account_id").orderBy("session_start", "session_end")
    latest = F.max("session_end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_micros("session_start") - F.unix_micros(latest) >= pause_us, F.lit(True))
    numbered = parts.withColumn("_opens", opens.cast("int")).withColumn("_number", F.sum("_opens").over(before))
    return _summed(numbered.groupBy("account_id", "_number")).drop("_number")


def new_sessions(txns: DataFrame, pause_us: int = HOUR_US) -> DataFrame:
    """Sessions of the given raw transactions alone; rows without account or time are ignored.

    An account's transactions are first reduced to one row a minute.
    """
    rows = txns.where("account_id is not null and txn_ts is not null").select(
        "account_id", F.floor(F.unix_micros("txn_ts") / MINUTE_US).alias("_minute"), F.col("txn_ts").alias("session_start"), F.col("txn_ts").alias("session_end"),
        F.lit(1).cast("bigint").alias("txn_count"), parse_amount("amount").alias("total_amount"), F.filter(F.array(normalize_country("country")), lambda c: c.isNotNull()).alias("used"),
    )
    return merge_sessions(_summed(rows.groupBy("account_id", "_minute")).drop("_minute"), pause_us)


def as_reported(sessions: DataFrame) -> DataFrame:
    """The columns of ``SESSIONS``, with the number of countries used."""
    return sessions.select("account_id", "session_start", "session_end", "txn_count", "total_amount", F.size("used").cast("bigint").alias("countries"))


def activity_sessions(spark: SparkSession, stream: DataFrame, work_dir: str, checkpoint: str, pause_us: int = HOUR_US) -> DataFrame:
    """Keep the session table current; returns it once the stream is read.

    ``stream`` must bring each transaction once.  Every stored row names the
    micro-batch that wrote it last, so one that is repeated after a failure
    leaves out the buckets it had already merged.
    """
    table = KeyedTable(spark, os.path.join(work_dir, "sessions"), ["account_id", "session_start"], bucket_col="account_id")

    def update(batch: DataFrame, batch_id: int) -> None:
        found = new_sessions(batch, pause_us)
        if table.exists():
            bucket = bucket_of(F.col("account_id"), table.buckets)
            stored = table.read()
            done = stored.where(F.col("batch_id") >= batch_id).select(bucket.alias(BUCKET)).distinct()
            found = found.withColumn(BUCKET, bucket).join(done, BUCKET, "left_anti").drop(BUCKET).checkpoint(eager=True)
            found = merge_sessions(found.unionByName(stored.drop("batch_id").join(found.select("account_id"), "account_id", "left_semi")), pause_us)
        found = found.withColumn("batch_id", F.lit(batch_id).cast("bigint")).checkpoint(eager=True)
        table.replace_groups(found, found.select("account_id"))

    run_batches(stream, update, checkpoint)
    return as_reported(table.read()) if table.exists() else spark.createDataFrame([], SESSIONS)
