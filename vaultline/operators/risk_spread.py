"""Risk that spreads from known frauds through shared merchants, owners and login devices.

Accounts and devices are linked only to merchants and customers, so risk moves
back and forth between the two sides.  A turn sends the risk that arrived last
from one side to the other and back; what it brings to a node is added up.
After some turns every node gets about the same fraction of what it got the
turn before.  The smallest and largest of these fractions bound everything
still to come, which tells when to stop and how much to add for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.sources.run_tables import RunTables

#: Risk of a known fraud itself, and the share of its risk that a node passes on.
SOURCE_RISK, PASSED_ON = 0.15, 0.85


def spread_risk(links: DataFrame, sources: DataFrame, tables: RunTables, error: float = 0.005) -> DataFrame:
    """Risk of the nodes on the sources' side, as ``u``, ``risk``; nodes that no source reaches are left out.

    ``links`` (u, v) has each link once, ``sources`` (u) each source.  A node's
    risk is ``SOURCE_RISK`` if it is a source, plus ``PASSED_ON`` times the sum
    of its neighbours' risks, each divided by the neighbour's number of links.
    The result is within ``error`` of that, relative to each node's risk.
    """
    ends = {c: links.groupBy(c).agg((PASSED_ON / F.count("*")).alias(f"from_{c}")) for c in ("u", "v")}
    weighted = tables.store("weighted", links.join(ends["u"], "u").join(ends["v"], "v"))
    last = sources.select("u", F.lit(SOURCE_RISK).alias("step"), F.lit(SOURCE_RISK).alias("total"))
    turn = 0
    while True:
        turn += 1
        last = tables.store(f"turn-{turn - 1}", last)
        across = weighted.join(last.where("step > 0").select("u", "step"), "u").groupBy("v").agg(F.sum(F.col("step") * F.col("from_u")).alias("step"))
        back = weighted.select("u", "v", "from_v").join(across, "v").groupBy("u").agg(F.sum(F.col("step") * F.col("from_v")).alias("new"))
        both = last.withColumnRenamed("step", "old").join(back, "u", "full")
        new, old = F.coalesce("new", F.lit(0.0)), F.coalesce("old", F.lit(0.0))
        both = tables.store(f"both-{turn}", both.select("u", old.alias("old"), new.alias("step"), (F.coalesce("total", F.lit(0.0)) + new).alias("total")))
        moved = both.where("step > 0")
        ratio = F.when(F.col("old") > 0, F.col("step") / F.col("old"))
        reached, least, most = moved.agg(F.count(F.when(F.col("old") == 0, 1)), F.min(ratio), F.max(ratio)).first()
        if least is None and not reached:
            return both.select("u", F.col("total").alias("risk"))
        if not reached and most < 1:
            low, high = least / (1 - least), most / (1 - most)
            if moved.agg(F.max(F.col("step") * (high - low) / 2 / (F.col("total") + F.col("step") * low))).first()[0] <= error:
                return both.select("u", (F.col("total") + F.col("step") * (low + high) / 2).alias("risk"))
        last = both.select("u", "step", "total")


def fraud_risk_spread(txns: DataFrame, accounts: DataFrame, logins: DataFrame, labels: DataFrame) -> DataFrame:
    """Every account's closeness to known fraud: account_id, is_source, links, risk.

    ``txns`` has one row per transaction and ``labels`` one per labelled
    transaction; ``accounts`` and ``logins`` may hold repeated rows.
    """
    tables = RunTables(txns.sparkSession, "risk-spread")
    named = lambda kind, column: F.concat(F.lit(f"{kind} "), F.col(column))
    links = (
        txns.select(named("account", "account_id").alias("u"), named("merchant", "merchant").alias("v"))
        .union(accounts.select(named("account", "account_id"), named("customer", "customer_id")))
        .union(logins.select(named("device", "device_id"), named("customer", "customer_id")))
    )
    links = tables.store("links", links.dropna().distinct())
    frauds = txns.join(labels.where("fraud_label = 1"), "transaction_id", "left_semi").select("account_id").dropna().distinct()
    frauds = tables.store("frauds", frauds)
    risks = spread_risk(links, frauds.select(named("account", "account_id").alias("u")), tables)
    known = txns.select("account_id").union(accounts.select("account_id")).dropna().distinct().withColumn("u", named("account", "account_id"))
    counts = links.groupBy("u").agg(F.count("*").alias("links"))
    found = known.join(frauds.withColumn("is_source", F.lit(True)), "account_id", "left").join(counts, "u", "left").join(risks, "u", "left")
    return found.select("account_id", F.coalesce("is_source", F.lit(False)).alias("is_source"), F.coalesce("links", F.lit(0)).cast("bigint").alias("links"), F.coalesce("risk", F.lit(0.0)).alias("risk"))
