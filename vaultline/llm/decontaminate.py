"""Benchmark decontamination: find test items that occur inside documents.

A test item is short and a document long, so their shingle sets resemble each
other little even if one holds the other.  Documents are therefore first
reduced, in order, to the shingles that occur in any item, and cut into
windows that fit the items' sizes: items of one size class are searched in
windows of four times the class's smallest size.  An item and the window that
holds it resemble each other enough for MinHash; what it proposes is verified
by exact containment of the item's shingles in the whole document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from vaultline.llm.shingles import MinHasher, distinct, mix, shingle_hashes, word_hashes
from vaultline.llm.tables import utf8
from vaultline.sources.run_tables import RunTables

LONGS = ArrayType(LongType())
#: A window holding 75 % of an item shares over 0.17 of its union with it, so
#: one of 96 minima agrees but once in 10^8 such cases.
MINIMA = 96
#: Bits of the filter of item shingles for each shingle, and the most shingles
#: one filter takes (32 MB); more items are searched in several parts.
FILTER_BITS, FILTER_SHINGLES = 256, 1 << 20


def _size_class(n: int) -> int:
    return max(0, n.bit_length() - 1)


def _minima(hasher: MinHasher, shingles: np.ndarray, size_class: int) -> np.ndarray:
    """Search keys: each minimum together with its place and the size class."""
    place = np.arange(hasher.size, dtype=np.uint64) + np.uint64(size_class * hasher.size)
    return mix((place << np.uint64(32)) | hasher.signature(shingles)).view(np.int64)


def _windows(shingles: np.ndarray, size_class: int) -> list[np.ndarray]:
    """Overlapping windows of which one holds any run of the class's longest items."""
    width, step = 4 << size_class, 2 << size_class
    return [shingles[at : at + width] for at in range(0, max(1, len(shingles) - step), step)]


def _arrays(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0] + [len(r) for r in rows])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *[r.view(np.int64) for r in rows]]), pa.int64()))


@F.arrow_udf(LONGS)
def _item_shingles(texts: pa.Array) -> pa.Array:
    return _arrays([distinct(shingle_hashes(w)) for w in word_hashes(utf8(texts))])


@F.arrow_udf(LONGS)
def _item_keys(shingles: pa.Array) -> pa.Array:
    hasher = MinHasher(MINIMA)
    return _arrays([_minima(hasher, x := np.array(s, dtype=np.int64).view(np.uint64), _size_class(len(x))) for s in shingles.to_pylist()])


def _position(shingles: np.ndarray, k: int, bits: int) -> np.ndarray:
    """Bit number k of each shingle in the filter, whose size is a power of two."""
    return (shingles >> np.uint64(32 * k) & np.uint64(bits - 1)).astype(np.int64)


def _search(documents: DataFrame, items: DataFrame, tables: RunTables, part: int, min_share: float) -> DataFrame:
    spark = documents.sparkSession
    shingles = items.select(F.explode("shingles").alias("shingle")).distinct()
    bits = 1 << max(10, math.ceil(math.log2(FILTER_BITS * max(1, shingles.count()))))
    flags = np.zeros(bits, dtype=bool)
    for batch in shingles.toArrow().to_batches():
        for k in range(2):
            flags[_position(batch["shingle"].to_numpy().view(np.uint64), k, bits)] = True
    packed = spark.sparkContext.broadcast(np.packbits(flags, bitorder="little"))
    classes = sorted({_size_class(r.n) for r in items.select(F.size("shingles").alias("n")).distinct().collect()})

    @F.arrow_udf(LONGS)
    def reduced(texts: pa.Array) -> pa.Array:
        table, kept = packed.value, []
        for words in word_hashes(utf8(texts)):
            own = shingle_hashes(words)
            for k in range(2):
                at = _position(own, k, bits)
                own = own[(table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            kept.append(own)
        return _arrays(kept)

    @F.arrow_udf(LONGS)
    def keys(shingles: pa.Array) -> pa.Array:
        hasher, rows = MinHasher(MINIMA), []
        for s in shingles.to_pylist():
            own = np.array(s, dtype=np.int64).view(np.uint64)
            rows.append(np.unique(np.concatenate([_minima(hasher, w, c) for c in classes for w in _windows(own, c)])))
        return _arrays(rows)

    suspects = tables.store(f"suspects-{part}", documents.select("doc_id", reduced("text").alias("found")).where(F.size("found") > 0))
    item_keys = tables.store(f"keys-{part}", items.select("item_id", F.explode(_item_keys("shingles")).alias("key")))
    pairs = suspects.select("doc_id", F.explode(keys("found")).alias("key")).join(item_keys, "key").select("doc_id", "item_id").distinct()
    pairs = tables.store(f"pairs-{part}", pairs)
    share = F.size(F.array_intersect("shingles", "found")) / F.size("shingles")
    return pairs.join(suspects, "doc_id").join(items, "item_id").select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= min_share)


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = 0.75) -> DataFrame:
    """Documents that hold a benchmark item.

    Takes documents (doc_id, text) and benchmark (item_id, text); returns
    doc_id, item_id, containment: the share of the item's distinct five-word
    shingles that the document has, ``min_share`` (0.75 at least) or more.  An
    item of fewer than five words is only found in a document that says
    nothing else.  Rows without an id, and items without words, take no part;
    rows that share an id count as one if any of them qualifies.
    """
    tables = RunTables(documents.sparkSession, "leaks")
    items = benchmark.where("item_id is not null").select("item_id", _item_shingles("text").alias("shingles")).where(F.size("shingles") > 0)
    items = tables.store("items", items)
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    parts = max(1, math.ceil((items.agg(F.sum(F.size("shingles"))).first()[0] or 0) / FILTER_SHINGLES))
    found = None
    for part in range(parts):
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        leaks = _search(documents, own, tables, part, min_share)
        found = leaks if found is None else found.unionByName(leaks)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
