"""Searches behind a fraud investigation: who else is affected, since when, and where it began.

Every search reduces transactions or logins to one row per key and day,
channel, merchant or device before it compares them, so a busy account
costs a task no more than its number of such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.parsing import utc_date
from vaultline.functions.text import normalize_text
from vaultline.operators.components import connected_components
from vaultline.operators.facts import conditional_flag
from vaultline.sources.run_tables import RunTables

DAY_US = 24 * 3_600_000_000


def channel_shift(txns: DataFrame, days: int = 7, min_recent: int = 3, min_history: int = 5, least_percent: int = 50) -> DataFrame:
    """Channels whose share of an account's transactions in the last ``days`` departs from its history.

    The last days end with the latest date of all transactions.  Accounts with
    fewer than ``min_recent`` or ``min_history`` transactions in the two periods
    are not judged.  Shares are compared as whole numbers, so a difference of
    exactly ``least_percent`` counts.
    """
    rows = txns.where(F.col("account_id").isNotNull() & F.col("txn_date").isNotNull())
    last_day = rows.agg(F.max("txn_date")).first()[0]
    recent = F.col("txn_date") > F.date_sub(F.lit(last_day).cast("date"), days)
    used = rows.groupBy("account_id", normalize_text(F.col("channel")).alias("channel")).agg(
        F.count(F.when(recent, 1)).alias("week_txns"), F.count(F.when(~recent, 1)).alias("history_txns")
    )
    account = Window.partitionBy("account_id")
    used = used.withColumn("week_all", F.sum("week_txns").over(account)).withColumn("history_all", F.sum("history_txns").over(account))
    judged = used.where((F.col("week_all") >= min_recent) & (F.col("history_all") >= min_history))
    whole = lambda name: F.col(name).cast("decimal(17,0)")
    apart = F.abs(whole("week_txns") * whole("history_all") - whole("history_txns") * whole("week_all"))
    return judged.where(100 * apart >= least_percent * whole("week_all") * whole("history_all")).select(
        "account_id", "channel", "week_txns",
        (F.col("week_txns") / F.col("week_all")).alias("week_share"),
        (F.col("history_txns") / F.col("history_all")).alias("history_share"),
    )


def common_purchase_point(txns: DataFrame, labels: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant: its accounts, and those whose first fraud followed a purchase there within ``days``.

    ``labels`` has one row per transaction.  The fraud itself is no such
    purchase, and an account counts once however often it bought there.
    """
    rows = txns.where(F.col("account_id").isNotNull() & F.col("txn_ts").isNotNull())
    frauds = labels.where("fraud_label = 1").select("transaction_id")
    first = rows.join(frauds, "transaction_id", "left_semi").groupBy("account_id").agg(F.min(F.unix_micros("txn_ts")).alias("fraud_us"))
    bought = rows.where(F.col("merchant").isNotNull()).select("account_id", "merchant", F.unix_micros("txn_ts").alias("us")).join(first, "account_id", "left")
    before = (F.col("us") >= F.col("fraud_us") - days * DAY_US) & (F.col("us") < F.col("fraud_us"))
    visits = bought.groupBy("merchant", "account_id").agg(F.max(conditional_flag(before)).alias("victim"))
    out = visits.groupBy("merchant").agg(F.count(F.lit(1)).alias("accounts"), F.sum("victim").cast("bigint").alias("victims"))
    return out.withColumn("victim_share", F.col("victims") / F.col("accounts"))


def login_attack_rings(logins: DataFrame) -> DataFrame:
    """Customers linked, directly or through others, by devices that failed to log in as several of them.

    ``logins`` has one row per login.  Each customer in a ring gets the ring's
    smallest customer id and size, and its failed and successful logins on
    such devices.
    """
    tables = RunTables(logins.sparkSession, "login-rings")
    known = logins.where(F.col("device_id").isNotNull() & F.col("customer_id").isNotNull())
    used = known.groupBy("device_id", "customer_id").agg(F.count(F.when(~F.col("success"), 1)).alias("failed"), F.count(F.when(F.col("success"), 1)).alias("succeeded"))
    used = tables.store("used", used)
    failing = used.where("failed > 0").groupBy("device_id").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
    attacks = tables.store("attacks", used.join(failing.where("first != last"), "device_id"))
    # Linking all customers of a device to its smallest one connects them as well as all pairs would.
    links = attacks.where("failed > 0").select(F.col("first").alias("a"), F.col("customer_id").alias("b"))
    rings = tables.store("rings", connected_components(links, tables, "linked"))
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    logged = attacks.groupBy("customer_id").agg(F.sum("failed").alias("failed_logins"), F.sum("succeeded").alias("successful_logins"))
    members = rings.join(sizes, "component").join(logged, F.col("node") == F.col("customer_id"))
    return members.select("customer_id", F.col("component").alias("ring_id"), "ring_size", "failed_logins", "successful_logins")


def with_idle_since(txns: DataFrame) -> DataFrame:
    """Add ``idle_since``: for an account's first transactions of a UTC day, its latest one on an earlier day.

    NULL for all others, whose account was active on the same day.
    """
    day = utc_date("txn_ts")
    days = txns.where(F.col("account_id").isNotNull() & F.col("txn_ts").isNotNull()).groupBy("account_id", day.alias("_day"))
    days = days.agg(F.min("txn_ts").alias("_first"), F.max("txn_ts").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("account_id").orderBy("_day"))
    starts = days.select("account_id", F.col("_first").alias("txn_ts"), before.alias("idle_since")).where("idle_since is not null")
    return txns.join(starts, ["account_id", "txn_ts"], "left").select(*txns.columns, "idle_since")


def trial_rules() -> dict[str, Column]:
    """Rules on trial, as conditions on transactions with ``idle_since``."""
    idle = F.unix_micros("txn_ts") - F.unix_micros("idle_since")
    return {"night": F.pmod(F.unix_micros("txn_ts"), F.lit(DAY_US)) < 5 * DAY_US // 24, "dormant_wakeup": idle >= 30 * DAY_US}


def add_rules(flags: DataFrame, txns: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``flags`` with a 0/1 column ``flag_<name>`` for each further rule, counted in ``rules_fired``.

    A rule is a name and a condition on the columns of ``txns``; NULL is 0.
    """
    names = [f"flag_{name}" for name in rules]
    own = txns.select(F.col("transaction_id").alias("_id"), *[conditional_flag(rule).alias(n) for n, rule in zip(names, rules.values(), strict=True)])
    fired = sum((F.col(n) for n in names), F.col("rules_fired")).cast("int")
    joined = flags.join(own, F.col("transaction_id").eqNullSafe(F.col("_id")))
    return joined.select(*[c for c in flags.columns if c != "rules_fired"], *names, fired.alias("rules_fired"))


def rule_trial(flags: DataFrame, labels: DataFrame, names: list[str]) -> DataFrame:
    """What each rule on trial flags, how precise it is, and what the other rules miss.

    ``flags`` comes from :func:`add_rules`, ``labels`` has one row per transaction.
    """
    known = labels.where("transaction_id is not null").select("transaction_id", "fraud_label")
    others = F.col("rules_fired") - sum((F.col(f"flag_{n}") for n in names), F.lit(0))
    rows = flags.withColumn("_new", others == 0).join(known, "transaction_id", "left")
    fraud = F.col("fraud_label") == 1
    count = lambda name, cond: F.count(F.when((F.col(f"flag_{name}") == 1) & cond, 1))
    totals = rows.agg(*[
        F.struct(
            F.lit(n).alias("rule"), count(n, F.lit(True)).alias("flagged"), count(n, F.col("_new")).alias("new_alerts"),
            count(n, F.col("fraud_label").isNotNull()).alias("labelled"), count(n, fraud).alias("true_positives"),
            count(n, fraud & F.col("_new")).alias("new_frauds"),
        ).alias(n)
        for n in names
    ])
    each = totals.select(F.explode(F.array(*names)).alias("r")).select("r.*")
    precision = F.when(F.col("labelled") > 0, F.col("true_positives") / F.col("labelled"))
    return each.select("rule", "flagged", "new_alerts", "labelled", "true_positives", precision.alias("precision"), "new_frauds")
