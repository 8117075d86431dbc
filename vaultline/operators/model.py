"""Fraud labels, model features, logistic-regression training, scoring and AUC.

Training uses MLlib's distributed L-BFGS: executors sum gradients over
their partitions and only the coefficient vector lives on the driver.
Features stay arrays of doubles in stored tables and are turned into ML
vectors only for fitting and scoring.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.dedup import latest_per_key

# Model inputs, in the order they appear in the feature vector.
FEATURE_NAMES = ["amount", "txn_count", "avg_txn_amount", "stddev_txn_amount", "is_high_value"]


def current_labels(labels: DataFrame) -> DataFrame:
    """One label per transaction: the latest ``labeled_at``; on a tie, label 1 wins."""
    return latest_per_key(labels, "transaction_id", F.struct("labeled_at", "fraud_label"))


def labelled_gold(gold: DataFrame, labels: DataFrame) -> DataFrame:
    """Gold rows that have a current label, with ``fraud_label``, ``label_source``, ``labeled_at``."""
    cur = current_labels(labels).select("transaction_id", "fraud_label", "label_source", "labeled_at")
    return gold.join(cur, "transaction_id", "inner").select(*gold.columns, "fraud_label", "label_source", "labeled_at")


def feature_array():
    """The feature vector as ``array<double>``; a missing deviation reads as 0."""
    return F.array(
        F.col("amount").cast("double"),
        F.col("txn_count").cast("double"),
        F.col("avg_txn_amount").cast("double"),
        F.coalesce(F.col("stddev_txn_amount"), F.lit(0.0)).cast("double"),
        F.col("is_high_value").cast("double"),
    )


def has_features():
    return F.col("amount").isNotNull() & F.col("txn_count").isNotNull() & F.col("avg_txn_amount").isNotNull()


def assemble_features(labelled: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows with complete inputs, as ``transaction_id``, ``features``, ``fraud_label`` (and ``keep``)."""
    extra = keep or []
    return labelled.where(has_features()).select("transaction_id", *extra, feature_array().alias("features"), "fraud_label")


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_vec", array_to_vector("features")).withColumn("_label", F.col("fraud_label").cast("double"))


def require_both_classes(df: DataFrame, label: str = "fraud_label", what: str = "training data") -> tuple[int, int]:
    """Counts of label 1 and label 0; raises when either class is missing."""
    row = df.agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"), F.count(F.when(F.col(label) == 0, 1)).alias("neg")
    ).first()
    if row["pos"] == 0 or row["neg"] == 0:
        raise ValueError(f"{what} holds only one class ({row['pos']} positives, {row['neg']} negatives)")
    return int(row["pos"]), int(row["neg"])


def train_logistic(train: DataFrame, max_iter: int = 100, reg_param: float = 0.0, standardization: bool = True,
                   tol: float = 1e-6) -> LogisticRegressionModel:
    """Binary logistic regression on ``features`` → ``fraud_label``."""
    require_both_classes(train)
    lr = LogisticRegression(
        featuresCol="_vec", labelCol="_label", maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0,
        standardization=standardization, tol=tol, family="binomial",
    )
    return lr.fit(_with_vector(train))


def train_logistic_l2(rows: DataFrame, C: float = 1.0, max_iter: int = 1000) -> LogisticRegressionModel:
    """The model minimising ``C·Σ log-loss + ½‖w‖²`` (intercept not penalised), unscaled features.

    MLlib minimises ``(1/n)·Σ log-loss + λ·½‖w‖²``, so ``λ = 1 / (C·n)``
    gives the same optimum; ``standardization=False`` keeps the penalty on
    the raw coefficients.
    """
    n = rows.count()
    return train_logistic(rows, max_iter=max_iter, reg_param=1.0 / (C * n), standardization=False, tol=1e-12)


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of label 1) and ``prediction`` (1.0 when probability > 0.5)."""
    scored = model.transform(df.withColumn("_vec", array_to_vector("features")))
    prob = vector_to_array("probability")[1]
    out = scored.withColumn("probability", prob).withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
    return out.drop("_vec", "rawPrediction", "_label")


def roc_auc(scored: DataFrame, score_col: str = "probability", label: str = "fraud_label", bins: int = 0) -> float:
    """Area under the ROC curve; ``bins=0`` is exact (ties count one half).

    With ``bins > 0`` the curve is down-sampled to about that many points.
    One-class input is an error rather than a meaningless 0 or 1.
    """
    require_both_classes(scored.where(F.col(score_col).isNotNull()), label, "scored data")
    ev = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=bins)
    data = scored.where(F.col(score_col).isNotNull()).select(
        F.col(score_col).cast("double").alias("_score"), F.col(label).cast("double").alias("_label")
    )
    return float(ev.evaluate(data))


def coefficient_rows(spark, model: LogisticRegressionModel) -> DataFrame:
    """The intercept and one coefficient per feature, as ``term``, ``coefficient`` rows."""
    terms = [("intercept", float(model.intercept))] + list(zip(FEATURE_NAMES, map(float, model.coefficients)))
    return spark.createDataFrame(terms, "term string, coefficient double")
