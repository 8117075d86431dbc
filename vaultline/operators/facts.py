"""The gold transaction fact and its per-account amount statistics.

The fact is a chain of left outer equi-joins (transaction → account →
customer) followed by a per-account aggregate joined back onto every
transaction.  No side is broadcast by force: accounts and customers grow
with the data, so join selection is left to adaptive execution, which
broadcasts a side only after measuring it and splits skewed partitions of
the transaction side (one account may hold a large share of all rows).
The statistics are a ``groupBy`` with map-side partial aggregation rather
than a window, so a hot account never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOLD_COLUMNS = [
    "account_id",
    "transaction_id",
    "txn_date",
    "amount",
    "txn_type",
    "account_type",
    "status",
    "customer_id",
    "dob",
    "risk_category",
    "avg_txn_amount",
    "stddev_txn_amount",
    "txn_count",
    "is_high_value",
]


def conditional_flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def join_accounts(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions with their account's ``account_type``, ``status`` and owner; orphans kept."""
    a = accounts.select(
        F.col("account_id").alias("a_account_id"),
        F.col("customer_id").alias("a_customer_id"),
        "account_type",
        "status",
    )
    return txns.join(a, txns["account_id"] == a["a_account_id"], "left").drop("a_account_id")


def account_features(txns: DataFrame, keep_null_key: bool = False) -> DataFrame:
    """Per account: mean and sample deviation of amounts, transaction and amount counts.

    ``txn_count`` counts non-NULL transaction ids, also where the amount is
    NULL; ``stddev_txn_amount`` is NULL with fewer than two amounts.
    """
    src = txns if keep_null_key else txns.where(F.col("account_id").isNotNull())
    return src.groupBy("account_id").agg(
        F.avg("amount").alias("avg_txn_amount"),
        F.stddev_samp("amount").alias("stddev_txn_amount"),
        F.count("transaction_id").alias("txn_count"),
        F.count("amount").alias("amount_count"),
    )


def high_value_condition(amount: Column, mean: Column, std: Column, k: float = 2.0) -> Column:
    """``amount > mean + k·std``, strictly; NULL when anything is NULL.

    Without any deviation no amount stands out: the mean of equal amounts may
    be rounded to slightly less than each of them.
    """
    return (std > 0) & (amount > mean + F.lit(k) * std)


def gold_fact(txns: DataFrame, accounts: DataFrame, customers: DataFrame, k: float = 2.0) -> DataFrame:
    """Gold fact: cleaned transactions, attributes, account statistics, high-value flag.

    Statistics, account and owner are first joined into one row per account
    (also for accounts known only from transactions), so the transactions
    themselves are joined, and shuffled by account, just once.
    """
    owners = customers.select(F.col("customer_id").alias("_owner"), "dob", "risk_category")
    known = join_accounts(account_features(txns), accounts).join(owners, F.col("a_customer_id") == F.col("_owner"), "left")
    known = known.select("account_id", "account_type", "status", F.col("_owner").alias("customer_id"), "dob", "risk_category", "avg_txn_amount", "stddev_txn_amount", "txn_count")
    fact = txns.select("transaction_id", "account_id", "txn_date", "amount", "txn_type")
    gold = fact.join(known, "account_id", "left").withColumn(
        "is_high_value",
        conditional_flag(high_value_condition(F.col("amount"), F.col("avg_txn_amount"), F.col("stddev_txn_amount"), k)),
    )
    return gold.select(*GOLD_COLUMNS)


def amount_zscore(gold: DataFrame) -> DataFrame:
    """How many account deviations each amount lies above the account mean.

    NULL when the amount or a statistic is NULL, or the deviation is 0.
    """
    return gold.select("transaction_id", "account_id", "amount", zscore().alias("zscore"))


def zscore() -> Column:
    """The score of :func:`amount_zscore` as a column of gold rows."""
    std = F.col("stddev_txn_amount")
    return F.when(std != 0, (F.col("amount") - F.col("avg_txn_amount")) / std)


def high_value_by_customer(gold: DataFrame, k: float = 2.0) -> DataFrame:
    """The high-value rule against the customer's baseline across all their accounts."""
    stats = (
        gold.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.avg("amount").alias("cust_avg_amount"), F.stddev_samp("amount").alias("cust_stddev_amount"))
    )
    out = gold.select("transaction_id", "customer_id", "amount").join(stats, "customer_id", "left")
    flag = conditional_flag(high_value_condition(F.col("amount"), F.col("cust_avg_amount"), F.col("cust_stddev_amount"), k))
    return out.select(
        "transaction_id", "customer_id", "amount", "cust_avg_amount", "cust_stddev_amount", flag.alias("is_high_value_customer")
    )


def orphan_transactions(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cleaned transactions whose account id matches no account exactly."""
    known = accounts.select("account_id").where(F.col("account_id").isNotNull())
    orphans = txns.join(known, "account_id", "left_anti")
    blank = F.col("account_id").isNull() | (F.col("account_id") == "")
    reason = F.when(blank, "null_account").otherwise("unknown_account")
    return orphans.select("transaction_id", "account_id", "amount", "txn_date", "source_file", reason.alias("reason"))


def accounts_without_customer(accounts: DataFrame, customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Accounts whose owner is NULL or missing from the customer master, with their activity."""
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    missing = accounts.join(known, "customer_id", "left_anti")
    activity = txns.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("txn_count"))
    out = missing.join(activity, "account_id", "left")
    return out.select(
        "account_id", "customer_id", "account_type", "status", F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count")
    )
