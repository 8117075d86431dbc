"""Mined rules against counting every rule by itself, and their use by name; amount limits against exact ranks."""

from __future__ import annotations

import datetime as dt
import os
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from vaultline.operators import rule_mining
from vaultline.plans import jobs
from vaultline.plans.layers import Layers

EXAMPLE = "transaction_id string, txn_ts timestamp, amount double, avg_txn_amount double, fraud_label int"


def direct_rules(rows) -> set[tuple]:
    """``rows`` are (month, conditions, fraud); every set of up to three conditions is counted by itself."""
    counts = defaultdict(lambda: [0, 0, 0, 0])
    testing = sorted({m for m, _, _ in rows})[-2:]
    for month, met, fraud in rows:
        for size in (1, 2, 3):
            for rule in combinations(sorted(met), size):
                at = 2 * (month in testing)
                counts[rule][at] += 1
                counts[rule][at + 1] += fraud
    mining = [f for m, _, f in rows if m not in testing]
    out = set()
    for rule, (n, frauds, tested, caught) in counts.items():
        precise = lambda r: counts[r][1] / counts[r][0]
        if frauds and frauds >= 0.02 * sum(mining) and precise(rule) >= 2 * sum(mining) / len(mining):
            if not any(precise(part) >= precise(rule) for size in range(1, len(rule)) for part in combinations(rule, size)):
                out.add((rule, n, frauds, tested, caught))
    return out


def test_rules_equal_direct_counts(spark):
    rng, examples, txns, rows = random.Random(5), [], [], []
    for i in range(4000):
        ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=rng.randrange(150 * 24 * 60))
        channel, country, kind = rng.choice(["web", " Web", "pos", "atm", "", None]), rng.choice(["ES", "fr", "DE ", None]), rng.choice(["debit", "credit"])
        mean = rng.choice([None, 0.0, 10.0, 10.0, 10.0])
        amount = rng.choice([1.0, 10.0, 29.99, 30.0, 250.0])
        clean = lambda x: (x or "").strip(" ").lower()
        values = {"channel": clean(channel), "country": clean(country), "txn_type": kind, "hours": str(ts.hour // 6)}
        if mean:
            values["amount_band"] = str(sum(amount >= k * mean for k in (1, 3, 10)))
        fraud = int(rng.random() < 0.02 + 0.3 * (values["channel"] == "atm" and values["country"] == "fr") + 0.2 * (values.get("amount_band") == "3"))
        examples.append((f"T{i}", ts, amount, mean, fraud))
        txns.append((f"T{i}", channel, country, kind))
        rows.append((ts.month, [f"{k}={v}" for k, v in values.items() if v], fraud))
    found = rule_mining.mine_rules(spark.createDataFrame(examples, EXAMPLE), spark.createDataFrame(txns, "transaction_id string, channel string, country string, txn_type string"))
    found = {(tuple(r.conditions), *r[1:]) for r in found.collect()}
    assert found == direct_rules(rows) and ("channel=atm", "country=fr") in {r[0] for r in found}


def test_mined_rules_can_be_tried_by_name(spark, sf0001):
    mined = jobs.mined_fraud_rules(spark, sf0001).orderBy("conditions").collect()
    rules = dict(list(jobs.stored_rules(spark, sf0001).items())[:3])
    assert list(rules.values()) == [r.conditions for r in mined[:3]] and rules
    tried = {r.rule: r for r in jobs.fraud_rule_trial(spark, sf0001, rules).collect()}
    for name, rule in zip(rules, mined, strict=False):
        assert tried[name].labelled >= rule.flagged + rule.test_flagged and tried[name].true_positives >= rule.frauds + rule.test_frauds


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_amount_limits_keep_their_ranks(spark, request, folder):
    folder = request.getfixturevalue(folder)
    amounts = defaultdict(list)
    for r in Layers(spark, folder).transactions().where("account_id is not null and txn_date is not null and amount is not null").collect():
        amounts[r.account_id, r.txn_date.replace(day=1)].append(r.amount)
        amounts[r.account_id, r.txn_date.replace(day=1, month=(r.txn_date.month - 1) // 3 * 3 + 1), "quarter"].append(r.amount)
    found = jobs.account_amount_limits(spark, folder).collect()
    assert len(found) == len(amounts)
    for r in found:
        key = (r.account_id, r.period_start) + (("quarter",) if (r.period_end - r.period_start).days > 40 else ())
        values = sorted(amounts[key])
        assert r.n == len(values) and r.p50 <= r.p95 <= r.p99
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            low, high = bisect_left(values, value) + 1, bisect_right(values, value)
            assert low <= high and low - 0.02 * r.n - 1 <= q * r.n <= high + 0.02 * r.n + 1
