"""Monthly retraining of the fraud model, with what was known at the time.

Every month a candidate is trained on the labels that had been given before
the month began, and both it and the stored model are judged on the month's
transactions.  The better one is stored, so scoring jobs and the next month's
run find it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.parsing import utc_date
from vaultline.operators import model, point_in_time
from vaultline.plans.layers import Layers
from vaultline.session import new_run_dir
from vaultline.sources.models import load_model, store_model
from vaultline.sources.run_tables import RunTables
from vaultline.sources.versions import VersionedTables

MONTHLY_MODEL = "monthly_fraud_model"
RUNS = "run_month date, train_rows bigint, test_rows bigint, candidate_auc double, stored_auc double, promoted boolean"


def label_periods(labels: DataFrame) -> DataFrame:
    """Each label of a transaction with the time it held: from ``known_from`` until before ``known_until`` (NULL: still).

    Of labels given at the same time, fraud wins.
    """
    given = labels.groupBy("transaction_id", F.unix_micros("labeled_at").alias("known_from")).agg(F.max("fraud_label").alias("fraud_label"))
    later = F.lead("known_from").over(Window.partitionBy("transaction_id").orderBy("known_from"))
    return given.withColumn("known_until", later)


def dated_examples(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of every labelled transaction as they stood before it, once for each period of its label.

    Columns: run_month (of the transaction), features, fraud_label,
    known_from, known_until.  Transactions without amount, or whose account
    had no amount before, are left out.
    """
    rows = point_in_time.point_in_time_features(txns, model.current_labels(labels)).where(model.has_features())
    month = F.trunc(utc_date("txn_ts"), "month")
    rows = rows.select("transaction_id", month.alias("run_month"), model.feature_array().alias("features"))
    return rows.join(label_periods(labels), "transaction_id").drop("transaction_id")


def retrain(examples: DataFrame, month: dt.date, store: VersionedTables, name: str = MONTHLY_MODEL, max_iter: int = 50) -> tuple:
    """One month's run over :func:`dated_examples`; returns its figures in the order of ``RUNS``.

    Without both classes among training and test rows nothing is trained,
    compared or stored.
    """
    begins = int(dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    then = (F.col("known_from") < begins) & F.coalesce(F.col("known_until") >= begins, F.lit(True))
    train = examples.where((F.col("run_month") < F.lit(month)) & then)
    test = examples.where((F.col("run_month") == F.lit(month)) & F.col("known_until").isNull())
    (train_rows, train_frauds), (test_rows, test_frauds) = (tuple(part.agg(F.count("*"), F.count(F.when(F.col("fraud_label") == 1, 1))).first()) for part in (train, test))
    if not (0 < train_frauds < train_rows and 0 < test_frauds < test_rows):
        return month, train_rows, test_rows, None, None, False
    candidate, stored = model.train_logistic(train, max_iter=max_iter), load_model(store, name)
    new, old = (None if fitted is None else model.roc_auc(model.score(fitted, test)) for fitted in (candidate, stored))
    promoted = old is None or new > old
    if promoted:
        store_model(store, name, candidate, {"run_month": month.isoformat(), "train_rows": train_rows, "test_rows": test_rows, "test_auc": new})
    return month, train_rows, test_rows, new, old, promoted


def monthly_retraining(txns: DataFrame, labels: DataFrame, store: VersionedTables) -> DataFrame:
    """All monthly runs in order, one row each; the first month only gives examples to train on."""
    spark = txns.sparkSession
    examples = RunTables(spark, "retraining").store("examples", dated_examples(txns, labels))
    months = sorted(r.run_month for r in examples.select("run_month").distinct().collect())
    return spark.createDataFrame([retrain(examples, month, store) for month in months[1:]], RUNS)


def model_monthly_retraining(spark: SparkSession, landed_root: str, store_root: str | None = None) -> DataFrame:
    """Replay all months of a landed folder's transactions.

    Models go to ``store_root``, by default a new folder, so that a replay
    starts without a stored model.
    """
    layers = Layers(spark, landed_root)
    store = VersionedTables(spark, store_root or new_run_dir(spark, "fraud-models"))
    return monthly_retraining(layers.transactions(), layers.landed("fraud_labels"), store)
