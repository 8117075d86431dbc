"""Periodic runs against a direct search of every period, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from vaultline.llm import periodic_runs, queries


def direct_runs(words) -> list[tuple[int, int, int]]:
    """Every maximal stretch of every period, a stretch counting for its smallest period only."""
    found, spans = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q) and (start, i + q) not in spans:
                spans.add((start, i + q))
                found.append((start, i + q - start, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random, n: int) -> list[str]:
    letters, words = "abcde"[: rng.choice([1, 2, 2, 3, 5])], []
    while len(words) < n:
        words += rng.choices(letters, k=rng.randrange(1, 9)) * rng.choice([1, 1, 2, 4, 5, 9])
    return words


def test_runs_equal_a_direct_search():
    rng, total = random.Random(1), 0
    for _ in range(1500):
        words = repetitive(rng, rng.randrange(90))
        found = periodic_runs.periodic_runs(periodic_runs.word_codes([w.encode() for w in words]))
        assert found == direct_runs(words)
        total += len(found)
    assert total > 1000


@pytest.mark.parametrize("recounts", [0, 1, 64])
def test_runs_do_not_depend_on_how_far_segments_were_split(monkeypatch, recounts):
    monkeypatch.setattr(periodic_runs, "RECOUNTS", recounts)
    words = [b"x%d" % (i % 7 if 300 < i < 400 else i) for i in range(2000)] + [b"y"] * 5 + [b"z"] * 6
    assert periodic_runs.periodic_runs(periodic_runs.word_codes(words)) == [(301, 99, 7), (2005, 6, 1)]


def test_a_very_long_run_is_found_once():
    codes = np.arange(200_000) % 1000
    assert periodic_runs.periodic_runs(codes) == [(0, 200_000, 1000)]
    assert periodic_runs.periodic_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


def test_digests_of_odd_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a a a a a", "É É É É É É", "b\x0bA a  A a A a\nA a c", *(" ".join(repetitive(rng, 60)) for _ in range(20))]
    rows = [(i, t, i, "x", 0) for i, t in enumerate(texts)] + [(None, "a a a a a a", 1, "x", 0), (0, None, 1, "x", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start long, runs string, n_runs long")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = queries.run_digests(df).collect()
    assert len(got) == len(rows) and queries.run_digests(df.limit(0)).count() == 0
    for r in got:
        words = ("a a a a a a" if r.doc_id is None else texts[r.doc_id] or "").split()
        runs = direct_runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == sha("".join("%d,%d,%d\n" % x for x in runs))
        assert r.collapsed_sha256 == sha(" ".join(w for i, w in enumerate(words) if i not in gone))
