"""The Bloom filter loses no key, lets few others through, and grows with its keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vaultline.llm import bloom


@pytest.mark.parametrize("keys", [1, 300, 60_000])
def test_few_other_keys_pass(spark, keys):
    entries = spark.range(keys).select(F.concat(F.lit("k"), "id").alias("key"))
    others = spark.range(20_000).select(F.concat(F.lit("other"), "id").alias("key"), F.lit(1).alias("_set"))
    assert bloom.possible_hits(entries, entries).count() == keys
    assert bloom.possible_hits(others, entries).count() < 0.01 * 20_000


def test_a_filter_at_its_limit_still_loses_no_key(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 3)
    entries = spark.range(500).select(F.col("id").alias("key"))
    assert bloom.possible_hits(entries, entries).count() == 500


def test_odd_keys(spark):
    some = spark.createDataFrame([("a", 1), (None, 2), ("a", 3)], "key string, n int")
    marked = {r.n: r.hit for r in bloom.with_possible_hit(some, some.where("n > 1"), "key", "hit").collect()}
    assert marked == {1: True, 2: False, 3: True}
    assert bloom.possible_hits(some, some.limit(0)).count() == 0
