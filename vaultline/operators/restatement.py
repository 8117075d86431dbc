"""How reported monthly totals changed afterwards, as late and corrected transactions arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.parsing import parse_amount, parse_date, utc_date
from vaultline.operators.dedup import latest_per_key

#: Amounts are added up as decimals, so that a total taken up and down again is the same.
EXACT = "decimal(28,6)"


def monthly_restatement(feed: DataFrame) -> DataFrame:
    """Each month's transactions as reported at every month end, and what changed since the month end before.

    ``feed`` holds all versions of the transactions.  A version counts from the
    end of the month it arrived in until a newer one does; so each transaction
    has a row only at the month ends that change it, and the totals are
    running sums of these changes.  Returns txn_month (of txn_date, NULL
    without one), as_of, txns, total_amount, added, removed and corrected,
    where a month has transactions now or had some before.
    """
    rows = feed.select("transaction_id", "txn_date", "amount", "ingested_at", F.add_months(F.trunc(utc_date("ingested_at"), "month"), 1).alias("as_of"))
    known = latest_per_key(rows, ["transaction_id", "as_of"], F.col("ingested_at"))
    known = known.select("transaction_id", "as_of", F.trunc(parse_date("txn_date"), "month").alias("month"), parse_amount("amount").alias("amount"))
    version = Window.partitionBy("transaction_id").orderBy("as_of")
    known = known.withColumn("old", F.lag(F.struct("month", "amount")).over(version))
    before, stays = F.col("old"), F.col("month").eqNullSafe(F.col("old.month"))
    exact = lambda amount: F.coalesce(amount.try_cast(EXACT), F.lit(0).cast(EXACT))
    change = lambda month, n, amount, added, removed, corrected: F.struct(
        month.alias("txn_month"), F.lit(n).alias("n"), amount.cast("decimal(29,6)").alias("amount"), added.cast("int").alias("added"), removed.cast("int").alias("removed"), corrected.cast("int").alias("corrected")
    )
    no, yes = F.lit(False), F.lit(True)
    # Leaving its old month and entering the new one, or staying with another amount.
    enters = change(F.col("month"), 1, exact(F.col("amount")), yes, no, no)
    leaves = change(F.col("old.month"), -1, -exact(F.col("old.amount")), no, yes, no)
    remains = change(F.col("month"), 0, exact(F.col("amount")) - exact(F.col("old.amount")), no, no, ~F.col("amount").eqNullSafe(F.col("old.amount")))
    changes = F.when(before.isNull(), F.array(enters)).when(~stays, F.array(enters, leaves)).otherwise(F.array(remains))
    by_month = known.select("as_of", F.explode(changes).alias("c")).select("as_of", "c.*").groupBy("txn_month", "as_of").agg(*[F.sum(c).alias(c) for c in ("n", "amount", "added", "removed", "corrected")])

    # Every month end from a month's first transaction on, also those that changed nothing; there are as many as months of arrivals.
    ends = F.array(*[F.lit(r.as_of) for r in rows.select("as_of").where("as_of is not null").distinct().collect()]).cast("array<date>")
    grid = by_month.groupBy(F.col("txn_month").alias("m")).agg(F.min("as_of").alias("since"))
    grid = grid.select("m", F.explode(F.filter(ends, lambda end: end >= F.col("since"))).alias("end"))
    full = grid.join(by_month, F.col("m").eqNullSafe(F.col("txn_month")) & (F.col("end") == F.col("as_of")), "left").fillna(0, ["n", "added", "removed", "corrected"])
    upto = Window.partitionBy("m").orderBy("end")
    full = full.select(
        F.col("m").alias("txn_month"), F.col("end").alias("as_of"), F.sum("n").over(upto).alias("txns"),
        F.coalesce(F.sum("amount").over(upto), F.lit(0)).cast("double").alias("total_amount"), *[F.col(c).cast("bigint").alias(c) for c in ("added", "removed", "corrected")],
    )
    return full.where("txns > 0 or removed > 0")
