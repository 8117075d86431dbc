"""Simple fraud rules found in labelled transactions.

A rule is a set of conditions ``attribute=value``.  Transactions are first
counted by all their attributes together; every rule is then judged from these
few counts, not from the transactions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.parsing import utc_date
from vaultline.functions.text import normalize_text
from vaultline.operators.point_in_time import point_in_time_features
from vaultline.sources.run_tables import RunTables

#: Least amount, as a multiple of the account's mean so far, of each band after the first.
BANDS = (1, 3, 10)
ATTRIBUTES = ("amount_band", "channel", "country", "hours", "txn_type")
#: Most conditions of a rule, months kept for testing, least share of all frauds found, and least precision as a multiple of the overall rate.
MOST_CONDITIONS, TEST_MONTHS, LEAST_SHARE_PERCENT, LEAST_LIFT = 3, 2, 2, 2


def conditions_met(txns: DataFrame) -> Column:
    """What a transaction meets, in byte order: ``attribute=value`` for each attribute it has.

    Needs amount and avg_txn_amount (the account's mean just before) beside the
    transaction's own columns.
    """
    ratio = lambda times: F.col("amount") >= times * F.col("avg_txn_amount") * (1 - 1e-9)  # rounding errors put no amount below its band
    band = sum((ratio(times).cast("int") for times in BANDS), F.lit(0))
    values = {
        "amount_band": F.when(F.col("avg_txn_amount") > 0, band).cast("string"),
        "hours": F.expr("pmod(unix_micros(txn_ts), 86400000000) div 21600000000").cast("string"),
        **{name: normalize_text(name) for name in ("channel", "country", "txn_type")},
    }
    return F.filter(F.array(*[F.when(values[a] != "", F.concat(F.lit(f"{a}="), values[a])) for a in ATTRIBUTES]), lambda c: c.isNotNull())


def with_conditions(txns: DataFrame) -> DataFrame:
    """``txns`` with the conditions that each meets, as ``met``."""
    everyone = txns.select("transaction_id", F.lit(0).alias("fraud_label"))
    before = point_in_time_features(txns, everyone).select("transaction_id", "avg_txn_amount")
    known = txns.join(before, "transaction_id", "left")
    return known.select(*txns.columns, conditions_met(known).alias("met"))


def meets(conditions: list[str]) -> Column:
    """Whether a row of :func:`with_conditions` meets all conditions of a rule."""
    return F.size(F.array_except(F.array(*[F.lit(c) for c in conditions]), "met")) == 0


def _subsets(conditions: Column, most: int) -> Column:
    """All sets of 1 to ``most`` of up to five conditions, each in their order."""
    places = [F.array(*[F.lit(i) for i in chosen]) for size in range(1, most + 1) for chosen in combinations(range(len(ATTRIBUTES)), size)]
    inside = F.filter(F.array(*places), lambda p: F.array_max(p) < F.size(conditions))
    return F.transform(inside, lambda p: F.transform(p, lambda i: conditions[i]))


def mine_rules(examples: DataFrame, txns: DataFrame) -> DataFrame:
    """Rules that find fraud well above its overall rate, with their counts on later months.

    ``examples`` are labelled transactions with the statistics before them
    (transaction_id, txn_ts, amount, avg_txn_amount, fraud_label); ``txns``
    has their other columns.  The latest ``TEST_MONTHS`` months only test.  A
    rule is left out if some of its conditions alone are as precise.  Returns
    conditions, flagged, frauds, test_flagged, test_frauds.
    """
    tables = RunTables(examples.sparkSession, "rule-mining")
    rows = examples.join(txns.select("transaction_id", "channel", "country", "txn_type"), "transaction_id")
    by_month = rows.groupBy(F.trunc(utc_date("txn_ts"), "month").alias("month"), conditions_met(rows).alias("met"))
    counts = tables.store("counts", by_month.agg(F.count("*").alias("n"), F.count(F.when(F.col("fraud_label") == 1, 1)).alias("frauds")))
    testing = [r.month for r in counts.select("month").distinct().orderBy(F.desc("month")).limit(TEST_MONTHS).collect()]
    tested = F.col("month").isin(testing)
    total = lambda column, part: F.coalesce(F.sum(F.when(part, F.col(column))), F.lit(0))
    sums = [total("n", ~tested).alias("flagged"), total("frauds", ~tested).alias("frauds"), total("n", tested).alias("test_flagged"), total("frauds", tested).alias("test_frauds")]
    everything, all_frauds = counts.agg(*sums[:2]).first()
    rules = tables.store("rules", counts.withColumn("conditions", F.explode(_subsets(F.col("met"), MOST_CONDITIONS))).groupBy("conditions").agg(*sums))

    enough = (F.col("frauds") > 0) & (100 * F.col("frauds") >= LEAST_SHARE_PERCENT * all_frauds) & (F.col("frauds") * everything >= LEAST_LIFT * all_frauds * F.col("flagged"))
    good = rules.where(enough)
    fewer = F.filter(_subsets(F.col("conditions"), MOST_CONDITIONS - 1), lambda s: F.size(s) < F.size("conditions"))
    parts = good.select("conditions", "flagged", "frauds", F.explode(fewer).alias("part"))
    alone = rules.select(F.col("conditions").alias("part"), F.col("flagged").alias("n"), F.col("frauds").alias("found"))
    needless = parts.join(alone, "part").where("found * flagged >= frauds * n").select("conditions").distinct()
    return good.join(needless, "conditions", "left_anti")
