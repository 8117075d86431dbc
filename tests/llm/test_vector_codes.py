"""Vector codes against the same arithmetic in Python integers, on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from vaultline.llm import queries, vector_codes

SCHEMA = "vec_id long, vector array<float>, label int, code string, error double"


def direct_codes(rows, parts=16, entries=64, rounds=2):
    """(codes, errors, codebooks) by the definition; ``rows`` are lists of integers by rising id."""
    width = len(rows[0]) // parts
    cut = [[tuple(r[p * width : (p + 1) * width]) for p in range(parts)] for r in rows]
    books = [[r[p] for r in cut[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda p, part: min(range(len(books[p])), key=lambda k: (away(part, books[p][k]), k))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for r in cut:
                members[nearest(p, r[p])].append(r[p])
            books[p] = [tuple(sum(x) // len(members[k]) for x in zip(*members[k], strict=True)) if k in members else b for k, b in enumerate(books[p])]
    codes = [[nearest(p, r[p]) for p in range(parts)] for r in cut]
    return codes, [sum(away(r[p], books[p][k]) for p, k in enumerate(c)) for r, c in zip(cut, codes, strict=True)], books


@pytest.mark.parametrize("size", [3, 20, 25, 30])
def test_products_of_large_integers_are_exact(size):
    draw = np.random.default_rng(size)
    left, right = (draw.integers(-(2**size) + 1, 2**size, shape) for shape in ((3, 50, 7), (3, 7, 9)))
    exact = np.einsum("pij,pjk->pik", left.astype(object), right.astype(object))
    assert (vector_codes.exact_products(left, right, size) == exact).all()


@pytest.mark.parametrize(("scale", "width"), [(0.02, 16), (0.3, 32), (60_000.0, 64)])
def test_codes_equal_integer_arithmetic(spark, scale, width):
    draw = np.random.default_rng(width)
    kept = [[float(x) for x in np.float32(v)] for v in draw.normal(0, scale, (150, width)).clip(-65_000, 65_000)]
    kept += kept[:5]  # repeated vectors
    rows = [(3 * i, v, i % 4 or None, "x", 0.5) for i, v in enumerate(kept)]
    odd = [(1, None, 1, "x", 0.5), (2, [None, *kept[0][1:]], 1, "x", 0.5), (4, [math.nan, *kept[0][1:]], 1, "x", 0.5), (5, [math.inf, *kept[0][1:]], 2, "x", 0.5)]
    found = {r.vec_id: r for r in queries.encode_table(spark.createDataFrame(rows[::-1] + odd, SCHEMA)).collect()}
    codes, errors, books = direct_codes([[math.floor(256 * x) for x in v] for v in kept])
    by_label = defaultdict(int)
    for r, e in zip(rows, errors, strict=True):
        by_label[r[2]] += e
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert set(found) == {r[0] for r in rows}
    for r, code, error in zip(rows, codes, errors, strict=True):
        assert tuple(found[r[0]])[1:] == ("".join(f"{k:02x}" for k in code), error, by_label[r[2]], digest)


def test_few_short_and_no_vectors(spark):
    rows = [(1, [0.5] * 16, 1, "x", 0.5), (None, [0.25], None, "x", 0.5), (7, [], 1, "x", 0.5)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r.error for r in queries.encode_table(df).collect()} == {0}
    assert queries.encode_table(df.limit(0)).count() == 0
    assert queries.encode_table(spark.createDataFrame([(1, None, 1, "x", 0.5)], SCHEMA)).count() == 0
