"""Fraud signals beyond the high-value rule, as batch operators.

Time-range rules ("failures in the trailing 24 hours") never sort one
key's events in one task.  Counts split the window into whole minutes
(from per-minute counts) and two partial boundary minutes; and interval
matches between two tables (a transaction within a day after a
login) use day buckets as an equi-join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.parsing import utc_date
from vaultline.functions.text import normalize_country
from vaultline.operators.dedup import earliest_per_key
from vaultline.operators.facts import conditional_flag
from vaultline.sources.run_tables import RunTables

HOUR_US = 3_600_000_000


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


MINUTE_US = 60_000_000


def count_in_trailing_window(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_ts: str,
    event_ts: str,
    width_us: int,
    out: str,
    include_upper: bool = True,
    grain_us: int = MINUTE_US,
    value: str | None = None,
) -> DataFrame:
    """Add ``out`` to every probe: events of the same key with time in
    ``[t - width_us, t]`` (or ``[t - width_us, t)`` without ``include_upper``),
    counted, or summed over the events' ``value`` column when one is given
    (NULL values add nothing).

    The window is split into whole grains (minutes) strictly inside it and
    the two partial grains at its ends.  Whole grains come from per-minute
    event counts, summed once per (key, probe minute); each partial grain
    is counted against the raw events of that one minute.  Every window
    partition therefore holds at most one key's minutes of two days, or
    one key's events of one minute: a key with a huge number of events is
    never sorted whole in one task.  Probes with a NULL key or time get
    NULL.
    """
    if width_us % grain_us:
        raise ValueError("the window width must be a whole number of grains")
    k = width_us // grain_us
    weight = F.coalesce(F.col(value).cast("double"), F.lit(0.0)) if value else F.lit(1)
    ev = events.where(F.col(key).isNotNull() & F.col(event_ts).isNotNull()).select(
        F.col(key), _micros(event_ts).alias("_x"), weight.alias("_w")
    ).withColumn("_m", F.floor(F.col("_x") / F.lit(grain_us)))
    valid = probes.where(F.col(key).isNotNull() & F.col(probe_ts).isNotNull())
    pr = valid.withColumn("_x", _micros(probe_ts)).withColumn("_m", F.floor(F.col("_x") / F.lit(grain_us)))

    # Whole minutes strictly inside the window, per (key, probe minute).
    per_minute = ev.groupBy(key, "_m").agg(F.sum("_w").alias("_n"))
    b = F.floor(F.col("_m") / F.lit(k))
    counts = per_minute.withColumn("_bucket", F.explode(F.array(b, b + 1))).withColumn("_probe", F.lit(False))
    wanted = pr.select(key, "_m").distinct().withColumn("_n", F.lit(0).cast(per_minute.schema["_n"].dataType))
    wanted = wanted.withColumn("_bucket", b).withColumn("_probe", F.lit(True))
    inner_w = Window.partitionBy(key, "_bucket").orderBy("_m").rangeBetween(-(k - 1), -1)
    inner = (
        counts.unionByName(wanted)
        .withColumn("_inner", F.sum("_n").over(inner_w))
        .where("_probe")
        .select(key, "_m", "_inner")
    )

    def partial(rows: DataFrame, shift_us: int, lower: bool) -> DataFrame:
        """Events in the probe's (shifted) minute on one side of the probe's (shifted) time."""
        tagged = rows.withColumn("_x", F.col("_x") + F.lit(shift_us)).withColumn(
            "_m", F.floor(F.col("_x") / F.lit(grain_us))
        ).withColumn("_event", F.lit(0).cast(ev.schema["_w"].dataType)).withColumn("_own", F.lit(True))
        events_side = ev.withColumn("_event", F.col("_w")).drop("_w").withColumn("_own", F.lit(False))
        both = tagged.unionByName(events_side, allowMissingColumns=True)
        # Frames that only grow are summed once along the rows, in either direction of time.
        time = -F.col("_x") if lower else F.col("_x")
        w = Window.partitionBy(key, "_m").orderBy(time).rangeBetween(Window.unboundedPreceding, 0 if lower or include_upper else -1)
        return both.withColumn("_c", F.coalesce(F.sum("_event").over(w), F.lit(0))).where("_own").drop("_event", "_own")

    pr = partial(pr, 0, lower=False).withColumnRenamed("_c", "_upper_part")
    pr = partial(pr, -width_us, lower=True).withColumnRenamed("_c", "_lower_part")
    pr = pr.withColumn("_x", F.col("_x") + F.lit(width_us)).withColumn("_m", F.floor(F.col("_x") / F.lit(grain_us)))
    joined = pr.join(inner, [key, "_m"], "left")
    total = F.coalesce(F.col("_inner"), F.lit(0)) + F.col("_upper_part") + F.col("_lower_part")
    result = total.cast("double") if value else total.cast("bigint")
    return joined.withColumn(out, result).drop("_x", "_m", "_inner", "_upper_part", "_lower_part")


def interval_join(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, width_us: int
) -> DataFrame:
    """Pairs with equal ``key`` where ``left_ts <= right_ts <= left_ts + width_us``.

    Each left row is copied to its time bucket and the next, and the pair
    is found with an equi-join on (key, bucket) followed by the exact test.
    """
    lb = F.floor(_micros(left_ts) / F.lit(width_us))
    l2 = left.where(F.col(left_ts).isNotNull()).withColumn("_bucket", F.explode(F.array(lb, lb + 1)))
    r2 = right.where(F.col(right_ts).isNotNull()).withColumn("_bucket", F.floor(_micros(right_ts) / F.lit(width_us)))
    joined = l2.join(r2, [key, "_bucket"], "inner")
    cond = (F.col(right_ts) >= F.col(left_ts)) & (_micros(right_ts) <= _micros(left_ts) + F.lit(width_us))
    return joined.where(cond).drop("_bucket")


def current_logins(logins: DataFrame) -> DataFrame:
    """One row per ``login_id``: the first delivery of each re-delivered event."""
    return earliest_per_key(logins, "login_id", F.col("ingested_at"))


def failed_login_burst(logins: DataFrame, hours: int = 24, threshold: int = 3) -> DataFrame:
    """Failures that bring the customer's failures in ``[t - hours, t]`` to ``threshold`` or more.

    ``logins`` must hold one row per ``login_id``; a NULL ``success`` is not a failure.
    """
    failures = logins.where(F.col("success") == F.lit(False)).select("login_id", "customer_id", "login_ts")
    counted = count_in_trailing_window(failures, failures, "customer_id", "login_ts", "login_ts", hours * HOUR_US, "failures_24h")
    return counted.where(F.col("failures_24h") >= threshold).select(
        "login_id", "customer_id", "login_ts", F.col("failures_24h").cast("bigint").alias("failures_24h")
    )


def suspect_logins(logins: DataFrame, hours: int = 24, threshold: int = 3) -> DataFrame:
    """Successful logins preceded by ``threshold`` or more failures in ``[t - hours, t)``."""
    successes = logins.where(F.col("success") == F.lit(True)).select("login_id", "customer_id", "login_ts")
    failures = logins.where(F.col("success") == F.lit(False)).select("customer_id", "login_ts")
    counted = count_in_trailing_window(
        successes, failures, "customer_id", "login_ts", "login_ts", hours * HOUR_US, "failures_before", include_upper=False
    )
    return counted.where(F.col("failures_before") >= threshold).select(
        "login_id", "customer_id", "login_ts", F.col("failures_before").cast("bigint").alias("failures_before")
    )


def account_takeover_pattern(
    logins: DataFrame, txns: DataFrame, accounts: DataFrame, hours: int = 24, threshold: int = 3
) -> DataFrame:
    """Transactions of the customer's accounts within ``hours`` after a suspect login."""
    suspects = suspect_logins(logins, hours, threshold)
    attacked = accounts.select("account_id", "customer_id").join(suspects.select("customer_id"), "customer_id", "left_semi")
    owned = txns.select("transaction_id", "account_id", "txn_ts", "amount").join(attacked, "account_id")
    pairs = interval_join(suspects, owned, "customer_id", "login_ts", "txn_ts", hours * HOUR_US)
    return pairs.select(
        "login_id", "customer_id", "login_ts", "failures_before", "transaction_id", "account_id", "txn_ts", "amount"
    )


def daily_counts(txns: DataFrame) -> DataFrame:
    """Rows per (account_id, txn_date), ignoring NULL accounts and dates."""
    return (
        txns.where(F.col("account_id").isNotNull() & F.col("txn_date").isNotNull())
        .groupBy("account_id", "txn_date")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


def frequency_spike(txns: DataFrame, factor: float = 2.0, min_count: int = 3, days: int = 7) -> DataFrame:
    """Account-days whose count is ≥ ``min_count`` and > ``factor`` × the mean of the previous ``days`` days.

    Counts are aggregated per account-day first, so the window only sees
    one row per day an account was active, however busy the account is.
    """
    return spikes_from_daily(daily_counts(txns), factor, min_count, days)


def spikes_from_daily(daily: DataFrame, factor: float = 2.0, min_count: int = 3, days: int = 7) -> DataFrame:
    """:func:`frequency_spike` over precomputed (account_id, txn_date, txn_count) rows."""
    w = Window.partitionBy("account_id").orderBy(F.unix_date("txn_date")).rangeBetween(-days, -1)
    prior = (F.coalesce(F.sum("txn_count").over(w), F.lit(0)) / F.lit(float(days))).alias("prior_daily_mean")
    out = daily.select("account_id", "txn_date", "txn_count", prior)
    return out.where((F.col("txn_count") >= min_count) & (F.col("txn_count") > F.lit(factor) * F.col("prior_daily_mean")))


def _ordered_before(ts_a: Column, id_a: Column, ts_b: Column, id_b: Column) -> Column:
    """(ts_a, id_a) sorts before (ts_b, id_b); NULL ids sort first."""
    id_less = (id_a.isNull() & id_b.isNotNull()) | (id_a < id_b)
    return (ts_a < ts_b) | ((ts_a == ts_b) & F.coalesce(id_less, F.lit(False)))


def unusual_country(txns: DataFrame, min_history: int = 5) -> DataFrame:
    """An account's first transaction in each country, once it has ``min_history`` earlier rows.

    Rows are ordered per account by ``txn_ts`` then ``transaction_id``.
    The number of earlier rows is found without ranking an account's rows
    in one task: earlier days come from per-day counts, and only rows on
    the first-use day itself are compared one by one.
    """
    rows = (
        txns.where(F.col("account_id").isNotNull() & F.col("txn_ts").isNotNull())
        .withColumn("country_code", normalize_country("country"))
        .where(F.col("country_code").isNotNull())
        .select("transaction_id", "account_id", "country_code", "txn_ts", utc_date("txn_ts").alias("day"))
    )
    first_use = (
        rows.groupBy("account_id", "country_code")
        .agg(F.min(F.struct("txn_ts", "transaction_id")).alias("first"))
        .select(
            "account_id",
            "country_code",
            F.col("first.txn_ts").alias("f_ts"),
            F.col("first.transaction_id").alias("f_id"),
        )
        .withColumn("f_day", utc_date("f_ts"))
    )
    all_rows = rows.select("account_id", "transaction_id", "txn_ts", "day")
    daily = all_rows.groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("n"))
    earlier_days = (
        first_use.join(daily, "account_id")
        .where(F.col("day") < F.col("f_day"))
        .groupBy("account_id", "country_code")
        .agg(F.sum("n").alias("n_days"))
    )
    same_day = (
        first_use.join(all_rows.withColumnRenamed("day", "f_day"), ["account_id", "f_day"])
        .where(_ordered_before(F.col("txn_ts"), F.col("transaction_id"), F.col("f_ts"), F.col("f_id")))
        .groupBy("account_id", "country_code")
        .agg(F.count(F.lit(1)).alias("n_same"))
    )
    prior = (
        first_use.join(earlier_days, ["account_id", "country_code"], "left")
        .join(same_day, ["account_id", "country_code"], "left")
        .withColumn("prior_txn_count", (F.coalesce("n_days", F.lit(0)) + F.coalesce("n_same", F.lit(0))).cast("bigint"))
    )
    return prior.where(F.col("prior_txn_count") >= min_history).select(
        F.col("f_id").alias("transaction_id"),
        "account_id",
        F.col("country_code").alias("country"),
        F.col("f_ts").alias("txn_ts"),
        "prior_txn_count",
    )


def apply_rules(df: DataFrame, rules: dict[str, Column], total: str = "rules_fired") -> DataFrame:
    """Add one 0/1 flag per named predicate (NULL counts as 0) and their sum."""
    flagged = df.withColumns({name: conditional_flag(cond) for name, cond in rules.items()})
    fired = sum((F.col(name) for name in rules), F.lit(0))
    return flagged.withColumn(total, fired.cast("int"))


def fraud_rule_flags(
    gold: DataFrame,
    txns: DataFrame,
    accounts: DataFrame,
    spikes: DataFrame,
    new_country: DataFrame,
    bursts: DataFrame,
    hours: int = 24,
) -> DataFrame:
    """All four fraud rules on every gold row, and the number fired.

    ``flag_failed_logins`` is set when the account's owner had a failed
    login burst in the ``hours`` before the transaction.
    """
    base = gold.select("transaction_id", "account_id", "txn_date", "is_high_value")
    spike_days = spikes.select("account_id", "txn_date", F.lit(True).alias("_spike"))
    country_rows = new_country.select(F.col("transaction_id").alias("_nc_tid"), F.lit(True).alias("_new_country"))
    # Only accounts whose owner ever had a burst matter, usually a small part.
    attacked = accounts.select("account_id", "customer_id").join(bursts.select("customer_id"), "customer_id", "left_semi")
    owned = txns.where(F.col("txn_ts").isNotNull()).select("transaction_id", "account_id", "txn_ts").join(attacked, "account_id")
    after_burst = count_in_trailing_window(owned, bursts, "customer_id", "txn_ts", "login_ts", hours * HOUR_US, "_bursts")
    burst_txns = after_burst.where("_bursts > 0").select(F.col("transaction_id").alias("_bl_tid"), F.lit(True).alias("_burst"))
    joined = (
        base.join(spike_days, ["account_id", "txn_date"], "left")
        .join(country_rows, F.col("transaction_id").eqNullSafe(F.col("_nc_tid")) & F.col("_new_country"), "left")
        .join(burst_txns, F.col("transaction_id").eqNullSafe(F.col("_bl_tid")) & F.col("_burst"), "left")
    )
    rules = {
        "flag_high_value": F.col("is_high_value") == 1,
        "flag_frequency_spike": F.col("_spike"),
        "flag_unusual_country": F.col("_new_country"),
        "flag_failed_logins": F.col("_burst"),
    }
    return apply_rules(joined, rules).select("transaction_id", "account_id", *rules.keys(), "rules_fired")


def amount_velocity(txns: DataFrame, hours: int = 1, factor: float = 3.0, min_count: int = 3) -> DataFrame:
    """Transactions after which the account's amount in the trailing ``hours`` exceeds
    ``factor`` times its mean amount per active hour, with at least ``min_count``
    transactions in that window.

    The mean per active hour is the account's total amount over the number
    of distinct UTC hours with a transaction.  Hourly totals tell first in which
    hours an account can have reached that much at all; only transactions of
    these hours, and of those just before, are then summed one by one, with
    the same minute decomposition as the login rules, so a busy account is
    never summed in one task.
    """
    rows = txns.where(F.col("account_id").isNotNull() & F.col("txn_ts").isNotNull() & F.col("amount").isNotNull()).select(
        "transaction_id", "account_id", "txn_ts", "amount", F.floor(_micros("txn_ts") / F.lit(HOUR_US)).alias("_hour")
    )
    hourly = rows.groupBy("account_id", "_hour").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_total"), F.sum(F.greatest("amount", F.lit(0.0))).alias("_most")
    )
    account = Window.partitionBy("account_id")
    in_time = account.orderBy("_hour")
    trailing, following = in_time.rangeBetween(-hours, 0), in_time.rangeBetween(0, hours)
    hourly = hourly.withColumn("mean_hourly_amount", F.sum("_total").over(account) / F.count(F.lit(1)).over(account))
    # A window lies within these hours.  The margin is for sums whose last digits depend on their order.
    most = F.sum("_most").over(trailing) * (1 + 1e-9)
    reached = (F.sum("_n").over(trailing) >= min_count) & (most > F.lit(factor) * F.col("mean_hourly_amount"))
    hourly = hourly.withColumn("_reached", reached).withColumn("_needed", F.max("_reached").over(following))
    tables = RunTables(txns.sparkSession, "amount-velocity")
    needed = tables.store("hours", hourly.where("_needed").select("account_id", "_hour", "_reached", "mean_hourly_amount"))
    near = tables.store("transactions", rows.join(needed, ["account_id", "_hour"]).drop("_hour"))

    width = hours * HOUR_US
    probes = near.where("_reached").drop("_reached")
    summed = count_in_trailing_window(probes, near, "account_id", "txn_ts", "txn_ts", width, "trailing_amount", value="amount")
    out = count_in_trailing_window(summed, near, "account_id", "txn_ts", "txn_ts", width, "trailing_count")
    hit = (F.col("trailing_count") >= min_count) & (F.col("trailing_amount") > F.lit(factor) * F.col("mean_hourly_amount"))
    return out.where(hit).select(
        "transaction_id", "account_id", "txn_ts", "amount", "trailing_amount", "trailing_count", "mean_hourly_amount"
    )
