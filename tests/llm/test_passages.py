"""Passage removal and its index against brute force, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vaultline.llm import passages
from vaultline.llm.passage_index import PassageIndex

SCHEMA = "doc_id long, text string, first long, start string, n_words int"


def test_the_index_finds_every_window_and_its_first_owner():
    rng = random.Random(0)
    for turn in range(150):
        window, letters = rng.randrange(2, 9), rng.choice([2, 4, 9])
        held = [[rng.randrange(1, letters) for _ in range(rng.randrange(1, 20))] for _ in range(rng.randrange(1, 8))]
        owners = [rng.randrange(50) for _ in held]
        largest = max(map(max, held))
        asked = [p for p in held if len(p) >= window] if turn % 2 else [[rng.randrange(1, largest + 1) for _ in range(rng.randrange(window, 30))] for _ in range(5)]
        index = PassageIndex(np.array([c for p in held for c in [*p, 0]]), np.repeat(owners, [len(p) + 1 for p in held]), window)
        ends = np.cumsum([len(p) for p in asked], dtype=np.int64)
        starts = ends - np.array([len(p) for p in asked], dtype=np.int64)
        texts = np.array([c for p in asked for c in p], dtype=np.int64)
        found = {place: owner for places, first in index.first_owners(texts, starts, ends) for place, owner in zip(places.tolist(), first.tolist(), strict=True)}
        want = {}
        for at, text in zip(starts.tolist(), asked, strict=True):
            for i in range(len(text) - window + 1):
                holders = [o for p, o in zip(held, owners, strict=True) for j in range(len(p) - window + 1) if p[j : j + window] == text[i : i + window]]
                if holders:
                    want[at + i] = min(holders)
        assert found == want


def direct_removal(rows, window):
    """The words left of each row, by comparing all windows of all rows."""
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - window + 1 if i is not None else 0):
            first[tuple(words[k : k + window])] = min(i, first.get(tuple(words[k : k + window]), i))
    left = []
    for i, text in rows:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        left.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return left


def odd_rows(window):
    rng = random.Random(window)
    words = lambda n, size=10**6: [f"w{rng.randrange(size)}" for _ in range(n)]
    shared = [words(window * k) for k in (1, 1, 2, 4)] + [words(window - 1)]
    rows = []
    for i in range(60):
        text = words(rng.randrange(2 * window))
        for passage in rng.choices(shared, k=rng.randrange(4)):
            text += passage[rng.randrange(3) :] + words(rng.randrange(5), 3)
        rows.append((i, " ".join(text)))
    long = words(20_000)
    rows += [(70, rows[9][1]), (71, rows[9][1].replace(" ", "\n\t")), (72, rows[9][1].upper()), (73, None), (74, ""), (75, " \n"), (None, rows[9][1])]
    rows += [(80, " ".join(long)), (81, " ".join([*long[5000:], *long[:7000]])), (82, "a " * 9 * window), (83, "a " * 5 * window + "b"), (5, "É " * 3 * window), (5, "É " * 3 * window), (6, "É " * 2 * window)]
    return rows


@pytest.mark.parametrize(("window", "stretches"), [(50, 1 << 13), (8, 1 << 13), (8, 6), (50, 3)])
def test_removal_equals_brute_force(spark, monkeypatch, window, stretches):
    monkeypatch.setattr(passages, "STRETCHES", stretches)
    rows = odd_rows(window)
    df = spark.createDataFrame([(i, t, 1, "x", 0) for i, t in rows], SCHEMA)
    out = passages.drop_repeated_passages(df, window)
    got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in out.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(direct_removal(rows, window), key=order)
    assert sum(r[2] > 0 for r in got) > 20
    assert set(out.columns) == {"doc_id", "text", "first", "start", "n_words", "n_removed"}


def test_no_documents(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
