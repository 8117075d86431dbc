"""Suspicious sequences: transactions of one account that meet conditions in order, within a time limit.

For every transaction only one thing must be known about those before it: the
latest start of a sequence they have brought as far as the condition before its
own.  That is a running maximum, taken in two steps, over whole minutes and
within a minute, so a busy account is never sorted whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.signals import HOUR_US, MINUTE_US


@dataclass(frozen=True)
class Pattern:
    """Conditions on transactions, to be met one after the other, the last at most ``hours`` after the first."""

    conditions: tuple[Column, ...]
    hours: int = 24


def known_patterns() -> dict[str, Pattern]:
    """Small test payments before a large one, and money that leaves as soon as it came."""
    amount, kind = F.col("amount"), F.col("txn_type")
    small = (amount > 0) & (amount <= 10)
    return {
        "card_testing": Pattern((small, small, amount >= 100)),
        "pass_through": Pattern((kind.isin("credit", "deposit") & (amount >= 500), kind.isin("transfer", "withdrawal") & (amount >= 500))),
    }


def _with_latest_before(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Add the largest ``value`` among the account's rows of strictly earlier time."""
    earlier = Window.partitionBy("account_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy("account_id", "minute").agg(F.max(value).alias("_largest"))
    minutes = minutes.select("account_id", "minute", F.max("_largest").over(earlier).alias("_before"))
    same = Window.partitionBy("account_id", "minute").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_within", F.max(value).over(same)).join(minutes, ["account_id", "minute"]).withColumn(out, F.greatest("_before", "_within")).drop("_before", "_within")


def completed_sequences(txns: DataFrame, name: str, pattern: Pattern) -> DataFrame:
    """Transactions that are the last of a sequence, with ``started_at``, the latest start of one they complete.

    Transactions of the same time never follow each other.  Others may lie
    between those of a sequence, and each may belong to many.  A condition
    that is NULL isn't met.
    """
    met = [F.coalesce(c, F.lit(False)).alias(f"met_{i}") for i, c in enumerate(pattern.conditions)]
    rows = txns.where("account_id is not null and txn_ts is not null").select("transaction_id", "account_id", "txn_ts", "amount", F.unix_micros("txn_ts").alias("us"), *met)
    rows = rows.where(" or ".join(f"met_{i}" for i in range(len(met)))).withColumn("minute", F.floor(F.col("us") / MINUTE_US))
    rows = rows.withColumn("start_0", F.when(F.col("met_0"), F.col("us")))
    for i in range(1, len(met)):
        rows = _with_latest_before(rows, f"start_{i - 1}", "_start").withColumn(f"start_{i}", F.when(F.col(f"met_{i}"), F.col("_start"))).drop("_start")
    start = F.col(f"start_{len(met) - 1}")
    return rows.where(F.col("us") - start <= pattern.hours * HOUR_US).select(
        F.lit(name).alias("pattern"), "transaction_id", "account_id", F.timestamp_micros(start).alias("started_at"), "txn_ts", "amount"
    )
