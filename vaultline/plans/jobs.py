"""Batch jobs over a folder of landed source tables.

Each job takes a session and the folder holding the landed tables
(``bank_txns.parquet``, ``bank_accounts.parquet`` ...) and returns its
result as a DataFrame.  The jobs named after a layer table replace it; the
others read the stored layers, which are rebuilt first when landed files
have changed (see :mod:`vaultline.plans.layers`).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.ml.classification import LogisticRegressionModel

from vaultline.operators import (
    amount_limits,
    cases,
    cleaning,
    facts,
    investigation,
    linkage,
    model,
    point_in_time,
    quality,
    reports,
    restatement,
    risk_spread,
    rule_mining,
    sampling,
    sequences,
    signals,
    spending,
)
from vaultline.plans.layers import GOLD_SOURCES, GOLD_TABLE, SILVER_SOURCES, Layers
from vaultline.sources import landing
from vaultline.sources.models import model_path, store_model
from vaultline.sources.run_tables import RunTables
from vaultline.sources.tables import sql_path_scan, table_row_count, table_scan, table_scan_retry
from vaultline.streaming.ingest import SOURCE_SCHEMAS, parse_landing_batch

LANDED_SOURCES = ["bank_customers", "bank_accounts", "bank_txns", "bank_details"]

MODEL = "fraud_model"

logger = logging.getLogger(__name__)


# --- silver -----------------------------------------------------------------


def silver_transactions(spark: SparkSession, landed_root: str) -> DataFrame:
    """Cleaned transactions, one per id, written to the silver layer."""
    return Layers(spark, landed_root).silver("stg_transactions", refresh=True)


def silver_customers(spark: SparkSession, landed_root: str) -> DataFrame:
    """Cleaned customers, latest version per id, written to the silver layer."""
    return Layers(spark, landed_root).silver("stg_customers", refresh=True)


def silver_accounts(spark: SparkSession, landed_root: str) -> DataFrame:
    """Cleaned accounts, one per id, written to the silver layer."""
    return Layers(spark, landed_root).silver("stg_accounts", refresh=True)


def silver_clients(spark: SparkSession, landed_root: str) -> DataFrame:
    """Cleaned bank clients with lenient join dates, written to the silver layer."""
    return Layers(spark, landed_root).silver("stg_clients", refresh=True)


def silver_layer_refresh(spark: SparkSession, landed_root: str, layers: Layers | None = None) -> DataFrame:
    """Rebuild the four silver tables and report their row and column counts."""
    layers = layers or Layers(spark, landed_root)
    rows = []
    for table in SILVER_SOURCES:
        stored = layers.silver(table, refresh=True)
        rows.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count", F.lit(len(stored.columns)).alias("column_count")
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def customer_dates_fallback(spark: SparkSession, landed_root: str) -> DataFrame:
    """Every customer row with dates read day-first or ISO."""
    return cleaning.customer_dates_fallback(Layers(spark, landed_root).landed("bank_customers"))


def quarantine_bad_transactions(spark: SparkSession, landed_root: str) -> DataFrame:
    """Write usable transactions to a silver table of their own and unusable ones, with reasons, to quarantine."""
    layers = Layers(spark, landed_root)
    marked = quality.split_transactions_for_quarantine(layers.landed("bank_txns"))
    marked = marked.checkpoint(eager=True)
    good = marked.where(F.size("reasons") == 0).drop("raw_amount", "raw_txn_date", "reasons")
    layers.write("stg_usable_transactions", good)
    bad = marked.where(F.size("reasons") > 0).select(
        "transaction_id", "account_id", "raw_amount", "raw_txn_date", "reasons"
    )
    return layers.write("quarantine_transactions", bad)


def data_quality_report(spark: SparkSession, landed_root: str) -> DataFrame:
    """Per landed table and column: NULLs, empties, unparseable values, repeated rows and keys."""
    layers = Layers(spark, landed_root)
    return quality.data_quality_report({name: layers.landed(name) for name in LANDED_SOURCES})


def duplicate_key_report(spark: SparkSession, landed_root: str) -> DataFrame:
    """Keys delivered more than once per landed table, exact repeats versus conflicting versions."""
    layers = Layers(spark, landed_root)
    return quality.duplicate_key_report({name: layers.landed(name) for name in LANDED_SOURCES})


# --- gold -------------------------------------------------------------------


def gold_fact_transactions(spark: SparkSession, landed_root: str) -> DataFrame:
    """The gold transaction fact, replaced with its old columns kept and read back."""
    return Layers(spark, landed_root).gold(refresh=True)


def account_features(spark: SparkSession, landed_root: str) -> DataFrame:
    """Per-account amount statistics over cleaned transactions."""
    return facts.account_features(Layers(spark, landed_root).transactions())


def orphan_transactions(spark: SparkSession, landed_root: str) -> DataFrame:
    """Cleaned transactions whose account is unknown."""
    layers = Layers(spark, landed_root)
    return facts.orphan_transactions(layers.transactions(), layers.accounts())


def accounts_without_customer(spark: SparkSession, landed_root: str) -> DataFrame:
    """Accounts whose owner is missing from the customer master."""
    layers = Layers(spark, landed_root)
    return facts.accounts_without_customer(layers.accounts(), layers.customers(), layers.transactions())


def gold_row_count(spark: SparkSession, landed_root: str) -> DataFrame:
    """Row count of the gold fact, read from its path as an ad-hoc SQL check would."""
    layers = Layers(spark, landed_root)
    layers.gold()
    return table_row_count(sql_path_scan(spark, layers.path(GOLD_TABLE)))


def gold_preview(spark: SparkSession, landed_root: str, n: int = 10) -> DataFrame:
    """The ``n`` gold rows with the smallest transaction ids."""
    gold = Layers(spark, landed_root).gold()
    return sampling.limit_rows(gold, n, [F.col("transaction_id").asc_nulls_last()])


def gold_load_retry(spark: SparkSession, landed_root: str) -> DataFrame:
    """Load the stored gold table, retrying briefly while it is unavailable."""
    layers = Layers(spark, landed_root)
    layers.gold()
    return table_scan_retry(spark, layers.path(GOLD_TABLE))


def txn_amount_zscore(spark: SparkSession, landed_root: str) -> DataFrame:
    """Each gold transaction's z-score against its account."""
    return facts.amount_zscore(Layers(spark, landed_root).gold())


def high_value_by_customer(spark: SparkSession, landed_root: str) -> DataFrame:
    """The high-value rule against each customer's baseline."""
    return facts.high_value_by_customer(Layers(spark, landed_root).gold())


def daily_txn_volume(spark: SparkSession, landed_root: str) -> DataFrame:
    return reports.daily_txn_volume(Layers(spark, landed_root).gold())


def daily_active_accounts_approx(spark: SparkSession, landed_root: str) -> DataFrame:
    return reports.daily_active_accounts_approx(Layers(spark, landed_root).gold())


def account_daily_activity(spark: SparkSession, landed_root: str) -> DataFrame:
    return reports.account_daily_activity(Layers(spark, landed_root).transactions())


def amount_quantiles_by_txn_type(spark: SparkSession, landed_root: str) -> DataFrame:
    return reports.amount_quantiles_by_txn_type(Layers(spark, landed_root).transactions())


def late_arrival_report(spark: SparkSession, landed_root: str) -> DataFrame:
    return reports.late_arrival_report(Layers(spark, landed_root).landed("bank_txns"))


def clients_by_country(spark: SparkSession, landed_root: str) -> DataFrame:
    return reports.clients_by_country(Layers(spark, landed_root).clients())


def login_failure_daily(spark: SparkSession, landed_root: str) -> DataFrame:
    logins = signals.current_logins(Layers(spark, landed_root).landed("logins"))
    return reports.login_failure_daily(logins)


def bronze_row_count(spark: SparkSession, landed_root: str) -> DataFrame:
    """Rows of each landed source table, repeats and NULL keys included."""
    layers = Layers(spark, landed_root)
    names = {"bank_customers": "customer", "bank_accounts": "account", "bank_details": "bank_details", "bank_txns": "transactions"}
    parts = [table_row_count(layers.landed(t)).select(F.lit(s).alias("source"), "row_count") for t, s in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- fraud signals ----------------------------------------------------------


def frequency_spike(spark: SparkSession, landed_root: str) -> DataFrame:
    return signals.frequency_spike(Layers(spark, landed_root).transactions())


def unusual_country(spark: SparkSession, landed_root: str) -> DataFrame:
    return signals.unusual_country(Layers(spark, landed_root).transactions())


def failed_login_burst(spark: SparkSession, landed_root: str) -> DataFrame:
    logins = signals.current_logins(Layers(spark, landed_root).landed("logins"))
    return signals.failed_login_burst(logins)


def account_takeover_pattern(spark: SparkSession, landed_root: str) -> DataFrame:
    layers = Layers(spark, landed_root)
    logins = signals.current_logins(layers.landed("logins"))
    return signals.account_takeover_pattern(logins, layers.transactions(), layers.accounts())


def country_txn_summary(spark: SparkSession, landed_root: str) -> DataFrame:
    txns = Layers(spark, landed_root).transactions()
    return reports.country_txn_summary(txns, signals.unusual_country(txns))


def rule_flags(layers: Layers, refresh: bool = False) -> DataFrame:
    """All fraud rules over the layers' gold fact, stored as a table and read back."""

    def build() -> DataFrame:
        txns = layers.transactions()
        logins = signals.current_logins(layers.landed("logins"))
        return signals.fraud_rule_flags(
            layers.gold(),
            txns,
            layers.accounts(),
            signals.frequency_spike(txns),
            signals.unusual_country(txns),
            signals.failed_login_burst(logins),
        )

    return layers.table("rule_flags", [*GOLD_SOURCES, "logins"], build, refresh)


def apply_fraud_rules(spark: SparkSession, landed_root: str, more_rules: dict[str, Column | list[str]] | None = None) -> DataFrame:
    """One 0/1 flag per fraud rule and transaction, and the number fired.

    ``more_rules`` adds rules by name, as conditions on the cleaned
    transactions and their ``idle_since`` (see ``investigation.with_idle_since``),
    or as :func:`stored_rules` gives them.
    """
    layers = Layers(spark, landed_root)
    return flags_with(layers, more_rules) if more_rules else rule_flags(layers, refresh=True)


def flags_with(layers: Layers, more_rules: dict[str, Column | list[str]]) -> DataFrame:
    """The flags of all rules and of ``more_rules``, stored for this run and read back."""
    txns = investigation.with_idle_since(layers.transactions())
    if any(isinstance(rule, list) for rule in more_rules.values()):
        txns = rule_mining.with_conditions(txns)
    rules = {name: rule_mining.meets(rule) if isinstance(rule, list) else rule for name, rule in more_rules.items()}
    return RunTables(layers.spark, "rule-trial").store("flags", investigation.add_rules(rule_flags(layers), txns, rules))


def fraud_rule_trial(spark: SparkSession, landed_root: str, rules: dict[str, Column | list[str]] | None = None) -> DataFrame:
    """What new rules would flag, before they are enabled; by default night-time and wake-up transactions."""
    layers, rules = Layers(spark, landed_root), rules or investigation.trial_rules()
    return investigation.rule_trial(flags_with(layers, rules), model.current_labels(layers.landed("fraud_labels")), list(rules))


def mined_fraud_rules(spark: SparkSession, landed_root: str) -> DataFrame:
    """Simple fraud rules found in the labelled transactions, stored for :func:`stored_rules`."""
    layers = Layers(spark, landed_root)
    return layers.write("mined_rules", rule_mining.mine_rules(point_in_time_training_set(spark, landed_root), layers.transactions()))


def stored_rules(spark: SparkSession, landed_root: str) -> dict[str, list[str]]:
    """The rules last mined, by name, ready to be tried or applied; mined first if there are none."""
    stored = Layers(spark, landed_root).versions.current("mined_rules")
    rules = table_scan(spark, stored) if stored else mined_fraud_rules(spark, landed_root)
    return {f"mined_{i}": conditions for i, conditions in enumerate(sorted(r.conditions for r in rules.select("conditions").collect()), 1)}


def account_risk_summary(spark: SparkSession, landed_root: str) -> DataFrame:
    layers = Layers(spark, landed_root)
    return reports.account_risk_summary(layers.gold(), rule_flags(layers))


def top_flagged_accounts(spark: SparkSession, landed_root: str, k: int = 100) -> DataFrame:
    layers = Layers(spark, landed_root)
    return reports.top_flagged_accounts(reports.account_risk_summary(layers.gold(), rule_flags(layers)), k)


def fraud_alert_queue(spark: SparkSession, landed_root: str) -> DataFrame:
    layers = Layers(spark, landed_root)
    return reports.fraud_alert_queue(rule_flags(layers), layers.gold(), layers.customers())


def customer_risk_profile(spark: SparkSession, landed_root: str) -> DataFrame:
    layers = Layers(spark, landed_root)
    return reports.customer_risk_profile(
        layers.customers(),
        layers.accounts(),
        layers.gold(),
        rule_flags(layers),
        signals.current_logins(layers.landed("logins")),
        model.current_labels(layers.landed("fraud_labels")),
    )


def fraud_rule_precision(spark: SparkSession, landed_root: str) -> DataFrame:
    layers = Layers(spark, landed_root)
    return reports.fraud_rule_precision(rule_flags(layers), model.current_labels(layers.landed("fraud_labels")))


# --- labels, features and models ---------------------------------------------


def labelled(layers: Layers, refresh: bool = False) -> DataFrame:
    """Gold rows with their current label, stored as a table and read back."""
    build = lambda: model.labelled_gold(layers.gold(), layers.landed("fraud_labels"))
    return layers.table("labelled_gold", [*GOLD_SOURCES, "fraud_labels"], build, refresh)


def labeled_gold_training_set(spark: SparkSession, landed_root: str) -> DataFrame:
    return labelled(Layers(spark, landed_root), refresh=True)


def assemble_features(spark: SparkSession, landed_root: str) -> DataFrame:
    return model.assemble_features(labelled(Layers(spark, landed_root)))


def label_balance(spark: SparkSession, landed_root: str) -> DataFrame:
    """Share of gold rows per current label (NULL: unlabelled), and labels naming no gold row (-1)."""
    layers = Layers(spark, landed_root)
    gold = layers.gold().select("transaction_id")
    cur = model.current_labels(layers.landed("fraud_labels")).select("transaction_id", "fraud_label")
    total = F.sum("rows").over(Window.partitionBy())
    per_label = (
        gold.join(cur, "transaction_id", "left")
        .groupBy("fraud_label")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("fraud_label").alias("label_value"), "rows")
    )
    per_label = per_label.withColumn("share", F.col("rows") / total)
    unmatched = (
        cur.join(gold.where(F.col("transaction_id").isNotNull()), "transaction_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 0)
        .select(F.lit(-1).alias("label_value"), "rows", F.lit(None).cast("double").alias("share"))
    )
    return per_label.unionByName(unmatched)


def sample_gold(spark: SparkSession, landed_root: str) -> DataFrame:
    return sampling.sample_rows(Layers(spark, landed_root).gold(), 0.2, 42, key="transaction_id")


def limit_then_sample(spark: SparkSession, landed_root: str) -> DataFrame:
    rows = labelled(Layers(spark, landed_root)).select("transaction_id", *model.FEATURE_NAMES, "fraud_label")
    return sampling.limit_then_sample(rows, 500, 0.1, 42)


def train_test_split(spark: SparkSession, landed_root: str) -> DataFrame:
    rows = model.assemble_features(labelled(Layers(spark, landed_root)))
    return sampling.train_test_split(rows, 0.2, 42).select("transaction_id", "part")


def train_test_split_by_account(spark: SparkSession, landed_root: str) -> DataFrame:
    rows = model.assemble_features(labelled(Layers(spark, landed_root)), keep=["account_id"])
    return sampling.train_test_split_by_group(rows, "account_id", 0.2, 42).select("transaction_id", "account_id", "part")


def train_fraud_model(layers: Layers) -> tuple[DataFrame, str, float]:
    """Sample 20% of labelled rows, split 80/20, fit (50 iterations), score the test part.

    Stores the predictions, and the model with its test AUC; returns the
    stored predictions, the model path and the AUC.
    """
    rows = model.assemble_features(labelled(layers))
    sampled = sampling.sample_rows(rows, 0.2, 42, key="transaction_id")
    split = sampling.train_test_split(sampled, 0.2, 42).checkpoint(eager=True)
    train = split.where(F.col("part") == "train").drop("part")
    test = split.where(F.col("part") == "test").drop("part")
    fitted = model.train_logistic(train, max_iter=50)
    predictions = model.score(fitted, test).select("transaction_id", "fraud_label", "features", "probability", "prediction")
    stored = layers.write("fraud_predictions", predictions)
    try:
        auc = model.roc_auc(stored)
    except ValueError:
        auc = float("nan")
    figures = {"test_auc": auc, "test_rows": stored.count()}
    path = store_model(layers.versions, MODEL, fitted, figures)
    logger.info("fraud model test AUC %.4f over %d rows", auc, figures["test_rows"])
    return stored, path, auc


def fraud_model_path(layers: Layers) -> str:
    """The model last stored by :func:`train_fraud_model`, which runs first if there is none."""
    return model_path(layers.versions, MODEL) or train_fraud_model(layers)[1]


def fraud_predictions(spark: SparkSession, landed_root: str) -> DataFrame:
    return train_fraud_model(Layers(spark, landed_root))[0]


def fraud_model_full_train(spark: SparkSession, landed_root: str) -> DataFrame:
    """Fit on 80% of all labelled rows; report coefficients, part sizes and the exact test AUC."""
    layers = Layers(spark, landed_root)
    split = sampling.train_test_split(model.assemble_features(labelled(layers)), 0.2, 42).checkpoint(eager=True)
    train = split.where(F.col("part") == "train").drop("part")
    test = split.where(F.col("part") == "test").drop("part")
    fitted = model.train_logistic(train, max_iter=100)
    auc = model.roc_auc(model.score(fitted, test))
    counts = split.groupBy().agg(
        F.count(F.when(F.col("part") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("part") == "test", 1)).alias("test_rows"),
    )
    return counts.select(
        F.lit(float(fitted.intercept)).alias("intercept"),
        F.array(*[F.lit(float(c)) for c in fitted.coefficients]).alias("coefficients"),
        "train_rows",
        "test_rows",
        F.lit(auc).alias("test_auc"),
    )


def fraud_model_l2(spark: SparkSession, landed_root: str) -> DataFrame:
    rows = model.assemble_features(labelled(Layers(spark, landed_root))).checkpoint(eager=True)
    return model.coefficient_rows(spark, model.train_logistic_l2(rows, C=1.0))


def score_all_transactions(spark: SparkSession, landed_root: str, stored_model: str | None = None) -> DataFrame:
    """Score every gold row with the stored fraud model, or the one at ``stored_model``; the scores are stored as a table."""
    layers = Layers(spark, landed_root)
    fitted = LogisticRegressionModel.load(stored_model or fraud_model_path(layers))
    gold = layers.gold()
    complete = gold.where(model.has_features()).select("transaction_id", "account_id", model.feature_array().alias("features"))
    scored = model.score(fitted, complete).select(
        "transaction_id", "account_id", "probability", F.col("prediction").cast("int").alias("prediction")
    )
    missing = gold.where(~model.has_features()).select(
        "transaction_id", "account_id", F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction")
    )
    return layers.write("transaction_scores", scored.unionByName(missing))


def _zscore_labelled(layers: Layers) -> DataFrame:
    """Labelled rows with their z-score rounded to 9 decimals.

    Mathematically equal scores (every two-amount account has z = ±1/√2)
    differ in their last bits after floating-point arithmetic; rounding
    makes them the ties the AUC counts one half.
    """
    scored = labelled(layers).select("transaction_id", "fraud_label", F.round(facts.zscore(), 9).alias("zscore"))
    return scored.where(F.col("zscore").isNotNull())


def _auc_row(spark: SparkSession, rows: DataFrame, bins: int) -> DataFrame:
    pos, neg = model.require_both_classes(rows, what="z-scored labelled rows")
    auc = model.roc_auc(rows, "zscore", "fraud_label", bins=bins)
    return spark.createDataFrame([(auc, pos, neg)], "auc double, positives bigint, negatives bigint")


def rule_auc_vs_labels(spark: SparkSession, landed_root: str) -> DataFrame:
    """Exact AUC of the account z-score against current labels."""
    return _auc_row(spark, _zscore_labelled(Layers(spark, landed_root)), 0)


def rule_auc_binned(spark: SparkSession, landed_root: str) -> DataFrame:
    """AUC of the z-score from at most 1000 score bins."""
    return _auc_row(spark, _zscore_labelled(Layers(spark, landed_root)), 1000)


def fraud_rate_by_segment(spark: SparkSession, landed_root: str) -> DataFrame:
    return reports.fraud_rate_by_segment(labelled(Layers(spark, landed_root)))


def point_in_time_training_set(spark: SparkSession, landed_root: str) -> DataFrame:
    """Labelled transactions with their account's statistics just before them."""
    layers = Layers(spark, landed_root)
    return point_in_time.point_in_time_features(layers.transactions(), model.current_labels(layers.landed("fraud_labels")))


# --- landing files ------------------------------------------------------------


def bronze_malformed_rows(spark: SparkSession, landed_root: str) -> DataFrame:
    """Landing-file rows with a wrong field count, written to a quarantine table."""
    layers = Layers(spark, landed_root)
    return layers.write("landing_quarantine", landing.malformed_rows(layers.landed("landing_files")))


def bronze_header_drift_report(spark: SparkSession, landed_root: str) -> DataFrame:
    """Per landing file: pinned columns missing, extra header names, reordering."""
    files = Layers(spark, landed_root).landed("landing_files")
    pinned = F.create_map(
        *[x for name, cols in SOURCE_SCHEMAS.items() for x in (F.lit(name), F.array(*[F.lit(c) for c in cols]))]
    )
    with_pinned = files.withColumn("_pinned", pinned[F.col("source")])
    drift = landing.header_drift(with_pinned.select("file_name", "source", "content", "_pinned"), F.col("_pinned"))
    return drift.select("file_name", "source", "missing_columns", "extra_columns", "reordered")


def landing_duplicate_files(spark: SparkSession, landed_root: str) -> DataFrame:
    """Landing files whose content already arrived under another name."""
    return landing.duplicate_files(Layers(spark, landed_root).landed("landing_files"))


def bronze_schema_pin(spark: SparkSession, landed_root: str) -> DataFrame:
    """Each source's column list from its first landing file, inferred once and kept with the landed folder's other tables.

    A source whose first file arrives later is added then; the others stay as they are.
    """
    layers = Layers(spark, landed_root)
    found, pinned = layers.landed("landing_files"), layers.versions.current("pinned_schemas")
    if not pinned:
        return layers.write("pinned_schemas", landing.first_file_headers(found))
    known = table_scan(spark, pinned)
    added = found.join(known.select("source").distinct(), "source", "left_anti")
    return known if added.isEmpty() else layers.write("pinned_schemas", known.unionByName(landing.first_file_headers(added.select(*found.columns))))


# --- further fraud reports ----------------------------------------------------


def shared_devices(spark: SparkSession, landed_root: str) -> DataFrame:
    """Devices that several customers logged in from."""
    return reports.shared_devices(signals.current_logins(Layers(spark, landed_root).landed("logins")))


def merchant_fraud_rate(spark: SparkSession, landed_root: str) -> DataFrame:
    """Labelled fraud rate and rule-flag share per merchant."""
    layers = Layers(spark, landed_root)
    return reports.merchant_fraud_rate(
        layers.transactions(), rule_flags(layers), model.current_labels(layers.landed("fraud_labels"))
    )


def customer_history_scd2(spark: SparkSession, landed_root: str) -> DataFrame:
    """Every version of each customer with its validity interval (type 2 history)."""
    return cleaning.customer_history(Layers(spark, landed_root).landed("bank_customers"))


def amount_velocity(spark: SparkSession, landed_root: str) -> DataFrame:
    """Transactions closing a trailing hour whose amount far exceeds the account's hourly mean."""
    return signals.amount_velocity(Layers(spark, landed_root).transactions())


def channel_shift(spark: SparkSession, landed_root: str) -> DataFrame:
    """Accounts that suddenly use other channels than before."""
    return investigation.channel_shift(Layers(spark, landed_root).transactions())


def common_purchase_point(spark: SparkSession, landed_root: str) -> DataFrame:
    """Merchants where many customers bought shortly before their first fraud."""
    layers = Layers(spark, landed_root)
    return investigation.common_purchase_point(layers.transactions(), model.current_labels(layers.landed("fraud_labels")))


def login_attack_rings(spark: SparkSession, landed_root: str) -> DataFrame:
    """Customers attacked from the same devices, in rings."""
    return investigation.login_attack_rings(signals.current_logins(Layers(spark, landed_root).landed("logins")))


def duplicate_customers(spark: SparkSession, landed_root: str) -> DataFrame:
    """People registered under several customer ids, among the master and the customer files that wait to be ingested."""
    layers = Layers(spark, landed_root)
    files = layers.landed("landing_files").where("source = 'customer'").select(F.col("file_name").alias("source_file"), "content")
    waiting = parse_landing_batch(files, SOURCE_SCHEMAS["customer"]).where("expected_fields = found_fields")
    master = layers.landed("bank_customers")
    return linkage.duplicate_customers(cleaning.clean_customers(master.unionByName(waiting.select(*master.columns))))


def fraud_risk_spread(spark: SparkSession, landed_root: str) -> DataFrame:
    """Every account's closeness to known fraud through merchants, owners and login devices."""
    layers = Layers(spark, landed_root)
    labels = model.current_labels(layers.landed("fraud_labels"))
    return risk_spread.fraud_risk_spread(layers.transactions(), layers.landed("bank_accounts"), layers.landed("logins"), labels)


def ordered_fraud_patterns(spark: SparkSession, landed_root: str, patterns: dict[str, sequences.Pattern] | None = None) -> DataFrame:
    """Transactions that complete a suspicious sequence; ``patterns`` by name, by default those the library knows."""
    txns = Layers(spark, landed_root).transactions()
    found = [sequences.completed_sequences(txns, name, p) for name, p in (patterns or sequences.known_patterns()).items()]
    return reduce(DataFrame.unionByName, found)


def spending_level_change(spark: SparkSession, landed_root: str) -> DataFrame:
    """The day on which each account's daily total changed level most clearly."""
    return spending.spending_level_change(Layers(spark, landed_root).transactions())


def account_amount_limits(spark: SparkSession, landed_root: str) -> DataFrame:
    """Usual and unusual amounts of every account by month and quarter, from stored daily summaries."""
    layers = Layers(spark, landed_root)
    summaries = layers.table("account_day_amounts", ["bank_txns"], lambda: amount_limits.daily_summaries(layers.transactions()))
    return amount_limits.calendar_limits(summaries)


def fraud_case_files(spark: SparkSession, landed_root: str) -> DataFrame:
    """Every customer's fraud alerts, gathered into cases."""
    layers = Layers(spark, landed_root)
    takeovers = account_takeover_pattern(spark, landed_root)
    labels = model.current_labels(layers.landed("fraud_labels"))
    return cases.fraud_case_files(rule_flags(layers), takeovers, layers.gold(), layers.transactions(), labels)


def monthly_restatement(spark: SparkSession, landed_root: str) -> DataFrame:
    """Monthly totals as reported at each month end, and what changed them afterwards."""
    return restatement.monthly_restatement(Layers(spark, landed_root).landed("bank_txns"))
