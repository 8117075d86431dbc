"""Changes in how much money goes through an account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Amounts are added up as decimals, so equal days are equal.
EXACT = "decimal(28,6)"


def spending_level_change(txns: DataFrame, least_days: int = 7) -> DataFrame:
    """The day that best divides an account's daily totals into two levels.

    The series runs from the account's first to its last day with an amount;
    days between without any count as 0.  The split with the smallest sum of
    squared deviations from the two means is taken, the earliest of equal
    ones, with ``least_days`` on either side.  Returns account_id,
    change_date, mean_before, mean_after and explained, the share of the
    series' variation that the split removes.

    Only days with amounts are rows here.  Along days without any, what a
    split explains is convex, so it is best at the first or last of them.
    """
    rows = txns.where("account_id is not null and txn_date is not null and amount is not null")
    days = rows.groupBy("account_id", F.unix_date("txn_date").alias("day")).agg(F.sum(F.col("amount").try_cast(EXACT)).alias("value"))
    account = Window.partitionBy("account_id")
    running = account.orderBy("day")
    days = days.withColumns({
        "first": F.min("day").over(account), "n": F.max("day").over(account) - F.min("day").over(account) + 1, "active": F.count("*").over(account),
        "low": F.min("value").over(account), "high": F.max("value").over(account),
        "total": F.sum("value").over(account).cast("double"), "up_to": F.sum("value").over(running).cast("double"), "next": F.lead("day").over(running),
    })
    varied = (F.col("low") != F.col("high")) | ((F.col("active") < F.col("n")) & (F.col("high") != 0))
    days = days.where((F.col("n") >= 2 * least_days) & varied)
    mean = F.col("total") / F.col("n")
    off = F.sum((F.col("value").cast("double") - mean) ** 2).over(account) + (F.col("n") - F.col("active")) * mean * mean

    # Splits between this day and the next one with an amount: the first and last that leave enough days on both sides.
    least, most = F.lit(least_days), F.col("n") - least_days
    earliest, latest = F.greatest(F.col("day") - F.col("first") + 1, least), F.least(F.col("next") - F.col("first"), most)
    splits = days.withColumn("off", off).where(F.col("next").isNotNull() & (earliest <= latest)).withColumn("before", F.explode(F.array_distinct(F.array(earliest, latest))))
    after = F.col("n") - F.col("before")
    gap = F.col("up_to") / F.col("before") - (F.col("total") - F.col("up_to")) / after
    splits = splits.withColumn("explained", F.least(F.lit(1.0), F.col("before") * after / F.col("n") * gap * gap / F.col("off")))
    # Splits within rounding errors of the best are as good.
    best = splits.withColumn("best", F.max("explained").over(account)).where(F.col("explained") >= F.col("best") - 1e-9)
    chosen = best.groupBy("account_id").agg(F.min(F.struct("before", "first", "up_to", "total", "n", "explained")).alias("s")).select("account_id", "s.*")
    return chosen.select(
        "account_id", F.date_from_unix_date(F.col("first") + F.col("before")).alias("change_date"),
        (F.col("up_to") / F.col("before")).alias("mean_before"), ((F.col("total") - F.col("up_to")) / (F.col("n") - F.col("before"))).alias("mean_after"), "explained",
    )
