"""Spreading risk against the solution of its equations in NumPy, on small made-up networks."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vaultline.operators import risk_spread
from vaultline.sources.run_tables import RunTables


def solved(links: set[tuple[str, str]], sources: set[str]) -> dict[str, float]:
    nodes = sorted({x for link in links for x in link} | sources)
    at = {n: i for i, n in enumerate(nodes)}
    near = np.zeros((len(nodes), len(nodes)))
    for u, v in links:
        near[at[u], at[v]] = near[at[v], at[u]] = 1
    passed = 0.85 * near / np.maximum(near.sum(axis=0), 1)
    risk = np.linalg.solve(np.eye(len(nodes)) - passed, [0.15 * (n in sources) for n in nodes])
    return dict(zip(nodes, risk.tolist(), strict=True))


def network(kind: str) -> tuple[set, set]:
    rng = random.Random(4)
    if kind == "chain":  # the far end gets a tiny risk, which must be right too
        return {(f"u{i // 2}", f"v{(i + 1) // 2}") for i in range(24)}, {"u0"}
    if kind == "hub":
        return {(f"u{i}", "v0") for i in range(300)} | {(f"u{i}", f"v{i}") for i in range(0, 300, 7)}, {"u3", "u7"}
    return {(f"u{rng.randrange(60)}", f"v{rng.randrange(40)}") for _ in range(110)}, {f"u{i}" for i in range(0, 80, 16)}


@pytest.mark.parametrize("kind", ["chain", "hub", "random"])
def test_risk_solves_the_equations(spark, kind):
    links, sources = network(kind)
    tables = RunTables(spark, "test-risk")
    out = risk_spread.spread_risk(spark.createDataFrame(sorted(links), "u string, v string"), spark.createDataFrame([(s,) for s in sorted(sources)], "u string"), tables)
    found, want = {r.u: r.risk for r in out.collect()}, solved(links, sources)
    assert {u for u, r in want.items() if r > 1e-300 and u[0] == "u"} == set(found)
    assert all(abs(r - want[u]) <= 0.01 * want[u] for u, r in found.items())


def test_accounts_of_a_small_bank(spark):
    # Made-up: A1 has a fraud; A2 shares its merchant, A3 its owner's device; A4 and A5 are apart.
    txns = spark.createDataFrame([("T1", "A1", "M1"), ("T2", "A2", "M1"), ("T3", "A2", "M1"), ("T4", "A4", None), ("T5", None, "M1")], "transaction_id string, account_id string, merchant string")
    accounts = spark.createDataFrame([("A1", "C1"), ("A1", "C1"), ("A3", "C3"), ("A5", "C5"), (None, "C1"), ("A4", None)], "account_id string, customer_id string")
    logins = spark.createDataFrame([("D", "C1"), ("D", "C3"), (None, "C5")], "device_id string, customer_id string")
    labels = spark.createDataFrame([("T1", 1), ("T2", 0)], "transaction_id string, fraud_label int")
    found = {r.account_id: r for r in risk_spread.fraud_risk_spread(txns, accounts, logins, labels).collect()}
    want = solved({("A1", "M1"), ("A2", "M1"), ("A1", "C1"), ("A3", "C3"), ("A5", "C5"), ("D", "C1"), ("D", "C3")}, {"A1"})
    assert {a: (r.is_source, r.links) for a, r in found.items()} == {"A1": (True, 2), "A2": (False, 1), "A3": (False, 1), "A4": (False, 0), "A5": (False, 1)}
    assert all(abs(r.risk - want.get(a, 0)) <= 0.01 * want.get(a, 0) for a, r in found.items()) and found["A5"].risk == 0
    nothing = risk_spread.fraud_risk_spread(txns, accounts, logins, labels.limit(0))
    assert {r.risk for r in nothing.collect()} == {0.0}
