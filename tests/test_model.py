"""Model training and evaluation checked against NumPy on collected test data."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vaultline.operators import model
from vaultline.plans import jobs
from vaultline.plans.layers import Layers


def _newton_l2(x: np.ndarray, y: np.ndarray, c: float = 1.0, iters: int = 100) -> np.ndarray:
    """Minimise C·Σ log-loss + ½‖w‖² (intercept unpenalised) by Newton's method."""
    xa = np.hstack([np.ones((x.shape[0], 1)), x])
    beta = np.zeros(xa.shape[1])
    penalty = np.eye(xa.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(xa @ beta)))
        grad = c * xa.T @ (p - y) + penalty @ beta
        hess = c * (xa.T * (p * (1 - p))) @ xa + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


def test_l2_coefficients_match_newton(spark, sf001):
    rows = model.assemble_features(jobs.labelled(Layers(spark, sf001))).toPandas()
    x = np.array(rows["features"].tolist(), dtype=float)
    y = rows["fraud_label"].to_numpy(dtype=float)
    expected = _newton_l2(x, y)
    got = {r["term"]: r["coefficient"] for r in jobs.fraud_model_l2(spark, sf001).collect()}
    values = [got["intercept"]] + [got[n] for n in model.FEATURE_NAMES]
    for g, e in zip(values, expected):
        assert math.isclose(g, e, rel_tol=1e-3, abs_tol=1e-6), (values, expected.tolist())


def _mann_whitney(scores, labels) -> float:
    pos = [s for s, l in zip(scores, labels) if l == 1]
    neg = [s for s, l in zip(scores, labels) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_counts_ties_half(spark):
    scores = [0.1, 0.4, 0.4, 0.8, 0.8, 0.2, 0.9, 0.4]
    labels = [0, 0, 1, 1, 0, 1, 1, 0]
    df = spark.createDataFrame(list(zip(scores, labels)), "probability double, fraud_label int")
    assert math.isclose(model.roc_auc(df), _mann_whitney(scores, labels), rel_tol=1e-12)


def test_auc_rejects_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.7, 1)], "probability double, fraud_label int")
    with pytest.raises(ValueError, match="one class"):
        model.roc_auc(df)


def test_current_label_prefers_latest_then_fraud(spark):
    import datetime as dt

    t = dt.datetime(2025, 5, 1)
    labels = spark.createDataFrame(
        [("T1", 0, "auto_clear", t), ("T1", 1, "chargeback", t), ("T2", 1, "chargeback", t), ("T2", 0, "analyst_review", t + dt.timedelta(days=1))],
        "transaction_id string, fraud_label int, label_source string, labeled_at timestamp",
    )
    out = {r["transaction_id"]: r["fraud_label"] for r in model.current_labels(labels).collect()}
    assert out == {"T1": 1, "T2": 0}


def test_predictions_are_one_logistic_model(spark, sf001):
    preds = jobs.fraud_predictions(spark, sf001).toPandas()
    x = np.hstack([np.ones((len(preds), 1)), np.array(preds["features"].tolist(), dtype=float)])
    logit = np.log(preds["probability"] / (1 - preds["probability"]))
    beta, *_ = np.linalg.lstsq(x, logit.to_numpy(), rcond=None)
    assert np.max(np.abs(x @ beta - logit.to_numpy())) < 1e-6
    assert ((preds["probability"] > 0.5).astype(float) == preds["prediction"]).all()
