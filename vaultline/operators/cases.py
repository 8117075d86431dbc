"""Fraud cases: a subject's alerts from all signals, gathered into what an analyst handles as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.parsing import utc_date

#: Signals by the column of the rule flags that raises them, in the order they are listed.
SIGNALS = {"failed_logins": "flag_failed_logins", "frequency_spike": "flag_frequency_spike", "high_value": "flag_high_value", "unusual_country": "flag_unusual_country"}
PAUSE_US = 7 * 24 * 3_600_000_000


def fraud_case_files(flags: DataFrame, takeovers: DataFrame, gold: DataFrame, txns: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per case: subject, first_alert, last_alert, alerts, accounts, signals, total_amount, status.

    An alert is a transaction that a rule flags or that follows an account
    takeover; its subject is the customer, or the account of an unknown one.
    After more than 7 days without an alert a subject's next one opens a new
    case; alerts without a time form a case of their own.  A subject's alerts
    are first reduced to one row per day, so a busy subject is not sorted
    alert by alert.
    """
    same = lambda df, name: F.col("transaction_id").eqNullSafe(df[name])
    taken = takeovers.select(F.col("transaction_id").alias("_taken"), F.lit(True).alias("account_takeover")).distinct()
    alerts = flags.select("transaction_id", "rules_fired", *SIGNALS.values()).join(taken, same(taken, "_taken"), "left").where("rules_fired > 0 or account_takeover")
    about = gold.select(F.col("transaction_id").alias("_gold"), F.coalesce("customer_id", "account_id").alias("subject"), "account_id", "amount")
    times = txns.select(F.col("transaction_id").alias("_txn"), "txn_ts")
    alerts = alerts.join(about, same(about, "_gold")).join(times, same(times, "_txn")).join(labels.select("transaction_id", "fraud_label"), "transaction_id", "left")

    raised = {"account_takeover": F.col("account_takeover"), **{name: F.col(flag) == 1 for name, flag in SIGNALS.items()}}
    sums = [
        F.min("txn_ts").alias("first_alert"), F.max("txn_ts").alias("last_alert"), F.count("*").alias("alerts"), F.collect_set("account_id").alias("owned"),
        F.sum("amount").alias("total_amount"), F.max("fraud_label").alias("worst"), F.count("fraud_label").alias("labelled"),
        *[F.max(F.coalesce(met, F.lit(False))).alias(name) for name, met in raised.items()],
    ]
    # A pause of 7 days always contains the end of a day, so a day's alerts are never apart.
    days = alerts.groupBy("subject", utc_date("txn_ts").alias("day")).agg(*sums)
    order = Window.partitionBy("subject").orderBy("day")
    opens = F.unix_micros("first_alert") - F.unix_micros(F.lag("last_alert").over(order)) > PAUSE_US
    timed = days.withColumn("case", F.sum(F.coalesce(opens, F.lit(False)).cast("int")).over(order))
    timed = timed.withColumn("case", F.when(F.col("day").isNotNull(), F.col("case")))
    cases = timed.groupBy("subject", "case").agg(
        F.min("first_alert").alias("first_alert"), F.max("last_alert").alias("last_alert"), F.sum("alerts").alias("alerts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("owned")))).cast("bigint").alias("accounts"), F.sum("total_amount").alias("total_amount"),
        F.max("worst").alias("worst"), F.sum("labelled").alias("labelled"), *[F.max(name).alias(name) for name in raised],
    )
    status = F.when(F.col("worst") == 1, "confirmed").when(F.col("labelled") == F.col("alerts"), "cleared").otherwise("open")
    signals = F.filter(F.array(*[F.when(F.col(name), name) for name in raised]), lambda s: s.isNotNull())
    return cases.select("subject", "first_alert", "last_alert", "alerts", "accounts", signals.alias("signals"), "total_amount", status.alias("status"))
