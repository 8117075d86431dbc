"""Near-duplicate documents: MinHash bands with sequential Bayesian verification.

1. Documents with equal shingle sets collapse into one class.
2. Classes that agree in a band of their MinHash signatures meet in a bucket.
   A bucket is compared in blocks of bounded size, inside tasks: signatures are
   read in batches, and a pair is given up as soon as the posterior probability
   that it is similar enough falls below the chosen miss probability.
3. From each block only a spanning forest of the most similar pairs goes on to
   exact verification on full sets, so that a large group of near copies costs
   as many pairs as it has members.  Its verified links join most of each group.
4. Buckets whose members these links leave apart are compared again, together
   with the members' full sets.  All surviving pairs of different components are
   verified inside the tasks, each pair in one bucket only, and again only a
   forest of links comes out.  So no link between components is lost, and pages
   that resemble each other not quite enough cost time but no rows.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.bloom import possible_hits
from vaultline.llm.shingles import MinHasher, mix, shingle_sets
from vaultline.llm.tables import utf8
from vaultline.operators.components import connected_components
from vaultline.sources.run_tables import RunTables

#: Least similarity, in percent of the union.
SIMILAR = 75
#: 32 bands of 4 minima: sets of similarity 0.75 share a bucket but 5 times in a million.
BANDS, BAND_MINIMA = 32, 4
#: Minima of every document, and of each batch compared.
MINIMA, BATCH = 256, 32
#: Probability of giving up a pair that is similar enough.
MISS = 1e-5
#: Members of a bucket that one task compares with as many others, and pairs compared at once.
BLOCK, PAIRS_AT_ONCE = 1024, 1 << 16
#: Shingles of such members, where full sets are compared.
BLOCK_SHINGLES = 1 << 21


@cache
def least_matches(n: int) -> int:
    """Fewest agreeing minima out of n that keep the posterior above MISS.

    With a uniform prior, the posterior probability of a similarity of t or
    more after m of n agreements equals that of at most m successes in n + 1
    draws of probability t.  Its terms are taken from logarithms: the first
    ones are too small for a floating-point number when n is large.
    """
    t, total = SIMILAR / 100, 0.0
    for m in range(n + 1):
        ways = math.lgamma(n + 2) - math.lgamma(m + 1) - math.lgamma(n + 2 - m)
        total += math.exp(ways + m * math.log(t) + (n + 1 - m) * math.log(1 - t))
        if total >= MISS:
            return m
    return n


def _packed(minima: np.ndarray) -> bytes:
    """A byte of each minimum; unequal minima rarely share it."""
    return (minima * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()


def _sketches():
    @F.arrow_udf("struct<n_shingles:bigint,print:binary,bands:array<bigint>,signature:binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        hasher, places = MinHasher(MINIMA), np.arange(BANDS, dtype=np.uint64)
        sizes, prints, bands, signatures = [], [], [], []
        for shingles in shingle_sets(utf8(texts)):
            sizes.append(len(shingles))
            if not len(shingles):
                prints.append(None), bands.append([]), signatures.append(None)
                continue
            sums = np.array([len(shingles), shingles.sum(dtype=np.uint64), mix(shingles + np.uint64(1)).sum(dtype=np.uint64)], dtype="<u8")
            minima = hasher.signature(shingles)
            keys = places
            for k in range(BAND_MINIMA):
                keys = mix(keys + minima[: BANDS * BAND_MINIMA].reshape(BANDS, BAND_MINIMA)[:, k])
            prints.append(sums.tobytes()), bands.append(keys.view(np.int64))
            signatures.append(_packed(minima))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            ["n_shingles", "print", "bands", "signature"],
        )

    return sketch


def _survivors(signatures: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that stay possible after all batches, with their agreements."""
    fit = 100 * np.minimum(sizes[a], sizes[b]) >= SIMILAR * np.maximum(sizes[a], sizes[b])
    a, b = a[fit], b[fit]
    agreed = np.zeros(len(a), dtype=np.int32)
    for start in range(0, signatures.shape[1], BATCH):
        part = signatures[:, start : start + BATCH]
        agreed += (part[a] == part[b]).sum(axis=1, dtype=np.int32)
        alive = agreed >= least_matches(start + BATCH)
        a, b, agreed = a[alive], b[alive], agreed[alive]
    return a, b, agreed


def _forest(size: int, a: np.ndarray, b: np.ndarray, agreed: np.ndarray) -> list[int]:
    """Indexes of a spanning forest that prefers pairs with more agreements."""
    root, chosen = list(range(size)), []
    for k in np.argsort(-agreed, kind="stable").tolist():
        x, y = int(a[k]), int(b[k])
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[y] = x
            chosen.append(k)
    return chosen


def _survivors_of(block: pa.Table, ids: np.ndarray, component: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The surviving pairs of a block (indexes and agreements), of different components if these are given."""
    signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
    side, low, high = block["side"].to_numpy(), block["low"][0].as_py(), block["high"][0].as_py()
    if low == high:
        a, b = np.triu_indices(len(ids), 1)
    else:
        a, b = (x.ravel() for x in np.meshgrid(np.flatnonzero(side == low), np.flatnonzero(side == high), indexing="ij"))
    if component is not None:
        apart = component[a] != component[b]
        a, b = a[apart], b[apart]
    sizes, steps = block["n_shingles"].to_numpy(), range(0, max(1, len(a)), PAIRS_AT_ONCE)
    parts = [_survivors(signatures, sizes, a[k : k + PAIRS_AT_ONCE], b[k : k + PAIRS_AT_ONCE]) for k in steps]
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _pairs(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    return pa.table({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])})


def _likely_forest(block: pa.Table) -> pa.Table:
    """A spanning forest of a block's most similar pairs."""
    block = block.sort_by("rep")
    ids = block["rep"].to_numpy()
    a, b, agreed = _survivors_of(block, ids)
    chosen = _forest(len(ids), a, b, agreed)
    return _pairs(ids, a[chosen], b[chosen])


def _verified_forest(block: pa.Table) -> pa.Table:
    """Links that join a block's components, each verified on full sets."""
    block = block.sort_by("rep")
    ids, component = block["rep"].to_numpy(), np.unique(block["component"].to_numpy(), return_inverse=True)[1]
    a, b, _ = _survivors_of(block, ids, component)
    bucket, buckets = block["bucket"][0].as_py(), block["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    for k in range(buckets.shape[1]):  # pairs that meet in a lower bucket are compared there
        here = (buckets[a, k] != buckets[b, k]) | (buckets[a, k] >= bucket)
        a, b = a[here], b[here]
    sets = block["shingles"].combine_chunks()
    ends, (values, codes) = sets.offsets.to_numpy() - sets.offsets[0].as_py(), np.unique(sets.flatten().to_numpy(), return_inverse=True)
    root, marked, links = list(range(len(ids))), np.zeros(len(values), dtype=bool), []

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    last, own = -1, codes[:0]
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        one, other = top(int(component[x])), top(int(component[y]))
        if one == other:
            continue
        if x != last:
            marked[own] = False
            last, own = x, codes[ends[x] : ends[x + 1]]
            marked[own] = True
        theirs = codes[ends[y] : ends[y + 1]]
        common = int(np.count_nonzero(marked[theirs]))
        if 100 * common >= SIMILAR * (len(own) + len(theirs) - common):
            root[other] = one
            links.append((x, y))
    a, b = (np.array(x, dtype=np.int64) for x in (zip(*links, strict=True) if links else ((), ())))
    return _pairs(ids, a, b)


def _blocks(members: DataFrame, blocks: Column, classes: DataFrame) -> DataFrame:
    """The rows of ``classes`` dealt to pairs of blocks (low, high) of every bucket."""
    side = F.pmod(F.xxhash64("rep"), blocks).alias("side")
    placed = members.select("bucket", "rep", side, F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    return placed.join(classes, "rep").withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    one = sets.select(F.col("rep").alias("a"), F.col("shingles").alias("left"))
    other = sets.select(F.col("rep").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(one, "a").join(other, "b").withColumn("common", F.size(F.array_intersect("left", "right")))
    return both.where(100 * F.col("common") >= SIMILAR * (F.size("left") + F.size("right") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by similar texts.

    Two documents are linked if the distinct five-word shingles they share
    make up 75 % of their union.  Returns doc_id, n_shingles, component_id
    (the smallest doc_id reachable over links, the own one included) and kept
    (whether that is the own one), a row for each row of ``docs``.  A text
    without words, or NULL, is linked with nothing.  A row without a doc_id
    is left out of the comparison and kept.  Rows that share a doc_id count
    as one document as soon as one of them has a link.
    """
    tables = RunTables(docs.sparkSession, "near-duplicates")
    sketched = tables.store("sketches", docs.select(F.col("doc_id").cast("long").alias("doc_id"), _sketches()("text").alias("s")).select("doc_id", "s.*"))
    prints = tables.store("prints", sketched.where("print is not null and doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("rep")))
    classes = sketched.join(prints.select("rep", F.col("print").alias("own")), (F.col("doc_id") == F.col("rep")) & (F.col("print") == F.col("own")))
    classes = tables.store("classes", classes.select("rep", "n_shingles", "bands", "signature").dropDuplicates(["rep"]))

    banded = classes.select("rep", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("rep")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "rep")).alias("y")).where("members > 1")
    # Bands often bring the same classes together; one bucket of equal ones is enough.
    chosen = tables.store("buckets", buckets.groupBy("members", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "members"))
    members = tables.store("members", banded.join(chosen, "bucket"))

    dealt = _blocks(members, F.ceil(F.col("members") / BLOCK), classes.select("rep", "n_shingles", "signature"))
    first = tables.store("pairs", dealt.groupBy("bucket", "low", "high").applyInArrow(_likely_forest, "a long, b long").distinct())
    involved = first.select(F.col("a").alias("rep")).union(first.select(F.col("b").alias("rep"))).distinct()
    involved = tables.store("involved", involved)

    @F.arrow_udf("array<bigint>")
    def full_set(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(utf8(texts))], pa.list_(pa.int64()))

    texts = possible_hits(docs.select(F.col("doc_id").cast("long").alias("rep"), "text").where("rep is not null"), involved, "rep")
    sets = tables.store("sets", texts.join(involved, "rep").select("rep", full_set("text").alias("shingles")).dropDuplicates(["rep"]))
    links = tables.store("links", _verified(first, sets))
    joined = connected_components(links, tables, "joined")

    # Only members with a possible partner can have a link, and only where their components differ.
    labelled = classes.join(involved, "rep", "left_semi").join(joined.withColumnRenamed("node", "rep"), "rep", "left")
    labelled = tables.store("labelled", labelled.withColumn("component", F.coalesce("component", "rep")))
    placed = members.select("bucket", "rep").join(labelled.select("rep", "component", "n_shingles"), "rep")
    apart = placed.groupBy("bucket").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"), F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    apart = tables.store("apart", placed.join(apart, "bucket").select("bucket", "rep", "members", "shingles"))
    own = apart.groupBy("rep").agg(F.collect_set("bucket").alias("own"))
    kept_buckets = F.transform("bands", lambda b: F.when(F.array_contains("own", b), b).otherwise(F.lit((1 << 63) - 1)))
    whole = labelled.join(own, "rep").select("rep", "component", "n_shingles", "signature", kept_buckets.alias("buckets")).join(sets, "rep")
    dealt = _blocks(apart, F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)), whole)
    more = tables.store("more-links", dealt.groupBy("bucket", "low", "high").applyInArrow(_verified_forest, "a long, b long").distinct())
    components = joined if more.isEmpty() else connected_components(links.unionByName(more), tables, "components")

    found = sketched.join(prints, "print", "left").join(components.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
