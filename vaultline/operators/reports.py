"""Operational and risk reports over the silver and gold tables.

All are single ``groupBy`` aggregations (partial aggregation before the
shuffle), with approximate sketches where the report allows an error so
that their cost stays linear at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.parsing import utc_date
from vaultline.functions.text import normalize_country, normalize_text
from vaultline.operators.ranking import global_row_number


def _count_if(cond) -> "F.Column":
    return F.count(F.when(cond, F.lit(1)))


def daily_txn_volume(gold: DataFrame) -> DataFrame:
    """Per (txn_date, txn_type): rows, total and mean amount, high-value rows, distinct accounts."""
    return gold.groupBy("txn_date", "txn_type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        _count_if(F.col("is_high_value") == 1).alias("high_value_count"),
        F.countDistinct("account_id").alias("accounts"),
    )


def account_daily_activity(txns: DataFrame) -> DataFrame:
    """Per account and day: rows, total and largest amount, distinct countries."""
    return (
        txns.where(F.col("account_id").isNotNull() & F.col("txn_date").isNotNull())
        .groupBy("account_id", "txn_date")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
            F.countDistinct(normalize_country("country")).alias("countries"),
        )
    )


def country_txn_summary(txns: DataFrame, new_country: DataFrame) -> DataFrame:
    """Per normalised country: rows, distinct accounts, total amount, new-country alerts."""
    base = (
        txns.withColumn("country", normalize_country("country"))
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.countDistinct("account_id").alias("accounts"),
            F.sum("amount").alias("total_amount"),
        )
    )
    alerts = new_country.groupBy("country").agg(F.count(F.lit(1)).alias("new_country_alerts"))
    out = base.join(alerts, base["country"].eqNullSafe(alerts["country"]), "left").drop(alerts["country"])
    return out.select(
        "country", "txn_count", "accounts", "total_amount",
        F.coalesce("new_country_alerts", F.lit(0)).cast("bigint").alias("new_country_alerts"),
    )


def amount_quantiles_by_txn_type(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th amount percentiles per transaction type.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank
    error about 1/accuracy), so no group is ever sorted whole.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = txns.where(F.col("amount").isNotNull()).groupBy("txn_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("txn_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def daily_active_accounts_approx(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows and HyperLogLog++ estimates of distinct accounts and customers."""
    return (
        gold.where(F.col("txn_date").isNotNull())
        .groupBy("txn_date")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.approx_count_distinct("account_id", rsd).alias("active_accounts"),
            F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
        )
    )


def login_failure_daily(logins: DataFrame) -> DataFrame:
    """Per customer and UTC day: attempts, failures, unknown outcomes, distinct channels."""
    return logins.groupBy("customer_id", utc_date("login_ts").alias("login_day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("success") == F.lit(False)).alias("failures"),
        _count_if(F.col("success").isNull()).alias("unknown"),
        F.countDistinct(normalize_text("channel")).alias("channels"),
    )


def clients_by_country(clients: DataFrame) -> DataFrame:
    """Per cleaned (country, gender): clients, first and last join date, unknown join dates."""
    return clients.groupBy("country", "gender").agg(
        F.count(F.lit(1)).alias("clients"),
        F.min("joined_bank").alias("first_joined"),
        F.max("joined_bank").alias("last_joined"),
        _count_if(F.col("joined_bank").isNull()).alias("unknown_join"),
    )


def late_arrival_report(raw_txns: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per UTC day of ``txn_ts``: rows, rows later than ``late_hours``, largest and 99th percentile lateness.

    The percentile is exact: counts per minute of lateness tell the minute
    that holds it, and only that minute's rows are ranked.
    """
    lateness = (F.unix_micros("ingested_at") - F.unix_micros("txn_ts")) / F.lit(3_600_000_000.0)
    rows = raw_txns.where(F.col("txn_ts").isNotNull()).select(utc_date("txn_ts").alias("txn_day"), lateness.alias("h"))
    days = rows.groupBy("txn_day").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("h") > late_hours).alias("late_rows"),
        F.max("h").alias("max_lateness_hours"),
        F.ceil(F.count("h") * F.lit(0.99)).alias("_rank"),
    )
    timed = rows.where(F.col("h").isNotNull()).withColumn("_minute", F.floor(F.col("h") * 60))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("txn_day").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    minutes = timed.groupBy("txn_day", "_minute").agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", before)
    holds = minutes.join(days.select("txn_day", "_rank"), "txn_day").where("_before < _rank and _rank <= _before + _n")
    place = F.row_number().over(Window.partitionBy("txn_day").orderBy("h")) + F.col("_before")
    found = timed.join(holds, ["txn_day", "_minute"]).withColumn("_place", place).where("_place = _rank")
    return days.join(found.select("txn_day", F.col("h").alias("p99_lateness_hours")), "txn_day", "left").drop("_rank")


def account_risk_summary(gold: DataFrame, flags: DataFrame) -> DataFrame:
    """Per account: activity, amount total and how often each rule fired."""
    g = gold.where(F.col("account_id").isNotNull()).select("transaction_id", "account_id", "account_type", "status", "amount")
    f = flags.select(
        F.col("transaction_id").alias("_tid"),
        "flag_high_value", "flag_frequency_spike", "flag_unusual_country", "flag_failed_logins", "rules_fired",
    )
    joined = g.join(f, g["transaction_id"].eqNullSafe(f["_tid"]), "left")
    return joined.groupBy("account_id").agg(
        F.first("account_type", ignorenulls=True).alias("account_type"),
        F.first("status", ignorenulls=True).alias("status"),
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.coalesce(F.sum("flag_high_value"), F.lit(0)).cast("bigint").alias("high_value_txns"),
        F.coalesce(F.sum("flag_frequency_spike"), F.lit(0)).cast("bigint").alias("spike_txns"),
        F.coalesce(F.sum("flag_unusual_country"), F.lit(0)).cast("bigint").alias("new_country_txns"),
        F.coalesce(F.sum("flag_failed_logins"), F.lit(0)).cast("bigint").alias("failed_login_txns"),
        _count_if(F.col("rules_fired") >= 1).alias("flagged_txns"),
    )


def top_flagged_accounts(summary: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with most flagged transactions (then larger total, then id).

    ``orderBy().limit()`` plans a partial top-k per partition, so only k
    rows per partition reach the final merge.
    """
    order = [F.col("flagged_txns").desc(), F.col("total_amount").desc_nulls_last(), F.col("account_id").asc()]
    top = summary.where(F.col("flagged_txns") > 0).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "account_id", "flagged_txns", "total_amount", "txn_count"
    )


def fraud_alert_queue(flags: DataFrame, gold: DataFrame, customers: DataFrame, min_rules: int = 2) -> DataFrame:
    """Transactions firing at least ``min_rules`` rules, with customer contact, most serious first.

    The rank is a global position computed by range partitioning, so the
    queue never passes through a single task.
    """
    alerts = flags.where(F.col("rules_fired") >= min_rules).select("transaction_id", "account_id", "rules_fired")
    g = gold.select(F.col("transaction_id").alias("_tid"), "customer_id", "amount", "txn_date")
    c = customers.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("_cid"), "email", "risk_category")
    joined = alerts.join(g, alerts["transaction_id"].eqNullSafe(g["_tid"]), "left").join(
        c, F.col("customer_id") == F.col("_cid"), "left"
    )
    order = [F.col("rules_fired").desc(), F.col("amount").desc_nulls_last(), F.col("transaction_id").asc_nulls_last()]
    ranked = global_row_number(joined, order, "rank")
    return ranked.select(
        "rank", "transaction_id", "account_id", "customer_id", "email", "risk_category", "amount", "txn_date", "rules_fired"
    )


def customer_risk_profile(
    customers: DataFrame, accounts: DataFrame, gold: DataFrame, flags: DataFrame, logins: DataFrame, labels: DataFrame
) -> DataFrame:
    """Per known customer: accounts, activity, flagged and fraud transactions, failed logins."""
    cust = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "risk_category")
    acc = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"))
    f = flags.select(F.col("transaction_id").alias("_tid"), "rules_fired")
    lab = labels.select(F.col("transaction_id").alias("_lid"), "fraud_label")
    g = (
        gold.where(F.col("customer_id").isNotNull())
        .select("transaction_id", "customer_id", "amount")
        .join(f, F.col("transaction_id").eqNullSafe(F.col("_tid")), "left")
        .join(lab, F.col("transaction_id") == F.col("_lid"), "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            _count_if(F.col("rules_fired") >= 1).alias("flagged_txns"),
            _count_if(F.col("fraud_label") == 1).alias("fraud_txns"),
        )
    )
    fails = (
        logins.where(F.col("success") == F.lit(False)).groupBy("customer_id").agg(F.count(F.lit(1)).alias("failed_logins"))
    )
    out = cust.join(acc, "customer_id", "left").join(g, "customer_id", "left").join(fails, "customer_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "customer_id",
        "risk_category",
        F.coalesce("accounts", zero).alias("accounts"),
        F.coalesce("txn_count", zero).alias("txn_count"),
        "total_amount",
        F.coalesce("flagged_txns", zero).alias("flagged_txns"),
        F.coalesce("failed_logins", zero).alias("failed_logins"),
        F.coalesce("fraud_txns", zero).alias("fraud_txns"),
    )


def fraud_rate_by_segment(labelled: DataFrame) -> DataFrame:
    """Fraud rate per (account_type, txn_type, risk_category), each dimension alone, and overall.

    One ``GROUPING SETS`` aggregate: Spark expands each row once per set
    (five copies) and still combines map-side, and ``grouping_id`` tells a
    real NULL value from a rolled-up dimension.
    """
    dims = ["account_type", "txn_type", "risk_category"]
    a, t, r = (F.col(d) for d in dims)
    out = labelled.groupingSets([[a, t, r], [a], [t], [r], []], a, t, r).agg(
        F.grouping_id(a, t, r).alias("gid"),
        F.count(F.lit(1)).alias("labelled"),
        _count_if(F.col("fraud_label") == 1).alias("frauds"),
    )
    level = (
        F.when(F.col("gid") == 0, "all3")
        .when(F.col("gid") == 3, "account_type")
        .when(F.col("gid") == 5, "txn_type")
        .when(F.col("gid") == 6, "risk_category")
        .otherwise("total")
    )
    return out.select(
        level.alias("level"), *dims, "labelled", "frauds", (F.col("frauds") / F.col("labelled")).alias("fraud_rate")
    )


def fraud_rule_precision(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Per rule (and any rule): labelled rows flagged, true positives, precision, recall."""
    rules = {
        "high_value": F.col("flag_high_value") == 1,
        "frequency_spike": F.col("flag_frequency_spike") == 1,
        "unusual_country": F.col("flag_unusual_country") == 1,
        "failed_logins": F.col("flag_failed_logins") == 1,
        "any_rule": F.col("rules_fired") >= 1,
    }
    joined = flags.join(labels.select("transaction_id", "fraud_label"), "transaction_id", "inner")
    aggs = [F.count(F.when(F.col("fraud_label") == 1, 1)).alias("positives")]
    for name, cond in rules.items():
        aggs.append(_count_if(cond).alias(f"{name}__flagged"))
        aggs.append(_count_if(cond & (F.col("fraud_label") == 1)).alias(f"{name}__tp"))
    wide = joined.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__flagged`, `{n}__tp`" for n in rules)
    long = wide.selectExpr("positives", f"stack({len(rules)}, {stack}) AS (rule, flagged, true_positives)")
    return long.select(
        "rule",
        F.col("flagged").cast("bigint").alias("flagged"),
        F.col("true_positives").cast("bigint").alias("true_positives"),
        F.when(F.col("flagged") > 0, F.col("true_positives") / F.col("flagged")).alias("precision"),
        F.when(F.col("positives") > 0, F.col("true_positives") / F.col("positives")).alias("recall"),
    )


def shared_devices(logins: DataFrame, min_customers: int = 2) -> DataFrame:
    """Login devices used by at least ``min_customers`` distinct customers.

    A device shared across customers is a classic sign of account farming
    or a compromised terminal.  ``logins`` should hold one row per login id.
    """
    return (
        logins.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("logins"),
            _count_if(F.col("success") == F.lit(False)).alias("failed_logins"),
            F.min("login_ts").alias("first_seen"),
            F.max("login_ts").alias("last_seen"),
        )
        .where(F.col("customers") >= min_customers)
    )


def merchant_fraud_rate(txns: DataFrame, flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Per merchant (trimmed, lower-cased; NULL for none): transactions, rule-flagged share,
    labelled transactions, frauds and labelled fraud rate."""
    t = txns.where(F.col("transaction_id").isNotNull()).select("transaction_id", normalize_text("merchant").alias("merchant"))
    f = flags.select("transaction_id", "rules_fired")
    lab = labels.select("transaction_id", "fraud_label")
    joined = t.join(f, "transaction_id", "left").join(lab, "transaction_id", "left")
    out = joined.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _count_if(F.col("rules_fired") >= 1).alias("flagged_txns"),
        F.count("fraud_label").alias("labelled"),
        _count_if(F.col("fraud_label") == 1).alias("frauds"),
    )
    return out.withColumns(
        {
            "flagged_share": F.col("flagged_txns") / F.col("txn_count"),
            "fraud_rate": F.when(F.col("labelled") > 0, F.col("frauds") / F.col("labelled")),
        }
    )
