"""Monthly retraining: labels as known at the time, and a stored model that a better one replaces."""

from __future__ import annotations

import datetime as dt
import random

from vaultline.operators import model
from vaultline.plans import retraining

LABEL = "transaction_id string, fraud_label int, label_source string, labeled_at timestamp"
EXAMPLE = "run_month date, features array<double>, fraud_label int, known_from long, known_until long"


def at(month: int, day: int = 1, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, month, day, hour, tzinfo=dt.timezone.utc)


def micros(when: dt.datetime) -> int:
    return int(when.timestamp()) * 1_000_000


def test_a_label_holds_until_the_next_one(spark):
    rows = [("a", 0, "x", at(1)), ("a", 1, "x", at(1)), ("a", 0, "y", at(3)), ("a", 0, "y", at(3)), ("b", 0, "x", at(2))]
    found = {tuple(r) for r in retraining.label_periods(spark.createDataFrame(rows, LABEL)).select("transaction_id", "fraud_label", "known_from", "known_until").collect()}
    assert found == {("a", 1, micros(at(1)), micros(at(3))), ("a", 0, micros(at(3)), None), ("b", 0, micros(at(2)), None)}


def examples(spark, sign: dict[int, int]):
    """Made-up examples: in month m a large first feature goes with fraud if ``sign[m]`` is 1, with the opposite if -1."""
    rng, rows = random.Random(1), []
    for month, direction in sign.items():
        for _ in range(200):
            x = rng.gauss(0, 1)
            rows.append((dt.date(2025, month, 1), [x, rng.random(), 1.0, 0.0, 0.0], int(direction * x + rng.gauss(0, 0.5) > 0), micros(at(month, 2)), None))
    return spark.createDataFrame(rows, EXAMPLE)


def test_replay_of_landed_months(spark, sf0001):
    runs = retraining.model_monthly_retraining(spark, sf0001).orderBy("run_month").collect()
    assert [r.run_month for r in runs] == [dt.date(2025, m, 1) for m in range(2, 7)]
    compared = [r for r in runs if r.candidate_auc is not None]
    assert [r.stored_auc is None for r in compared] == [True] + [False] * (len(compared) - 1)
    assert all(r.promoted == (r.stored_auc is None or r.candidate_auc > r.stored_auc) for r in compared)
