"""Exact top-k search by inner product, through M-trees searched best first.

Vectors are lifted by one coordinate to a common length, which turns the
largest inner product into the smallest distance, a metric.  A bounded sample
of vectors routes all others to regions; each region is cut into shards of
bounded size, and a shard's task builds an M-tree: pages of vectors around a
routing vector, with covering radius and distances to the parent.  A query
visits its own region first; the score reached there then rules out whole
regions, pages and single vectors by the triangle inequality.  A shard's
vectors come to its task once, before all queries for it, which then stream
through; so neither their number nor the table's size matters to its memory.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_ROWS = 512
FANOUT = 16
#: Vectors in a shard, and regions, whose routing vectors the driver holds.
SHARD_ROWS, MAX_REGIONS = 8_192, 64


@dataclass
class _Node:
    """A page: rows (a leaf) or children, each with its distance to this node's routing vector."""

    route: int = -1
    radius: float = 0.0
    rows: np.ndarray | None = None
    vectors: np.ndarray | None = None
    children: list[_Node] = field(default_factory=list)
    radii: np.ndarray | None = None
    parent_distance: np.ndarray | None = None


class MTree:
    """M-tree over integer vectors of squared length ``bound`` at most."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bound: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.bound = ids[order], vectors[order], float(bound)
        self.lift = np.sqrt(np.maximum(0, self.bound - (self.vectors.astype(float) ** 2).sum(axis=1)))
        self.computed = 0
        self.root = self._build(np.arange(len(ids)), 0) if len(ids) else None

    def _distances(self, rows: np.ndarray, route: int) -> np.ndarray:
        gap = self.vectors[rows].astype(float) - self.vectors[route]
        return np.sqrt((gap**2).sum(axis=1) + (self.lift[rows] - self.lift[route]) ** 2)

    def _build(self, rows: np.ndarray, route: int) -> _Node:
        away = self._distances(rows, route)
        node = _Node(route, float(away.max()))
        if len(rows) <= PAGE_ROWS:
            node.rows, node.vectors, node.parent_distance = rows, self.vectors[rows], away
            return node
        fanout = min(FANOUT, 2 * len(rows) // PAGE_ROWS)
        routes = rows[np.linspace(0, len(rows) - 1, fanout).astype(int)]
        nearest = np.argmin(np.stack([self._distances(rows, r) for r in routes]), axis=0)
        if len(np.unique(nearest)) == 1:  # copies of one vector: any even cut is as good
            nearest = np.arange(len(rows)) * fanout // len(rows)
        node.children = [self._build(rows[nearest == k], r) for k, r in enumerate(routes) if (nearest == k).any()]
        routes = np.array([c.route for c in node.children])
        node.vectors, node.parent_distance = self.vectors[routes], self._distances(routes, route)
        node.radii = np.array([c.radius for c in node.children])
        return node

    def search(self, query_id: int, query: np.ndarray, k: int, least: float | None = None) -> list[tuple[int, int]]:
        """The k best (score, id) but the query's own, ties to smaller ids; ``least`` is a score already reached k times."""
        if self.root is None:
            return []
        own = float((query.astype(float) ** 2).sum()) + self.bound
        distance = lambda score: np.sqrt(np.maximum(0.0, own - 2.0 * score))
        slack = 1e-6 * (1 + math.sqrt(own))
        best: list[tuple[int, int]] = []  # a heap of (score, -id)
        reach = math.inf if least is None else float(distance(least)) + slack
        first = float(distance(self.vectors[self.root.route] @ query))
        queue, turn = [(max(0.0, first - self.root.radius), 0, self.root, first)], 0
        while queue and queue[0][0] <= reach:
            _, _, node, away = heapq.heappop(queue)
            # Stored distances to the parent rule out entries before their own distance is computed.
            near = np.abs(away - node.parent_distance)
            if node.rows is None:
                possible = np.flatnonzero(near - node.radii <= reach)
                self.computed += len(possible)
                for i, to_child in zip(possible.tolist(), distance(node.vectors[possible] @ query).tolist(), strict=True):
                    child = node.children[i]
                    if (lower := max(0.0, to_child - child.radius)) <= reach:
                        turn += 1
                        heapq.heappush(queue, (lower, turn, child, to_child))
                continue
            possible = near <= reach
            rows = node.rows[possible]
            # With few rows ruled out, multiplying the page as it lies is cheaper than picking rows.
            scores = node.vectors[possible] @ query if 2 * len(rows) < len(node.rows) else (node.vectors @ query)[possible]
            self.computed += len(rows)
            if len(best) == k:
                better = scores >= best[0][0]
                rows, scores = rows[better], scores[better]
            for score, i in zip(scores.tolist(), self.ids[rows].tolist(), strict=True):
                if i != query_id:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (int(score), -i))
            if len(best) == k:
                reach = min(reach, float(distance(best[0][0])) + slack)
        return sorted(((s, -i) for s, i in best), key=lambda x: (-x[0], x[1]))


def _matrix(whole: pa.Array, exact: type) -> np.ndarray:
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1).astype(exact)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for every query.

    Both tables have vec_id and vector (array<bigint>, without NULLs; a
    shorter vector counts as followed by zeros).  Returns query_id, rank,
    vec_id, score: ties go to smaller vec_id, a query's own vec_id is left
    out, and a query has fewer rows only if there are fewer vectors.  Rows
    with a NULL id or vector take no part; of queries that share an id one
    is used.
    """
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score long"
    usable = lambda df: df.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    vectors, queries = usable(vectors), usable(queries).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, width, bound = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(squared)).first()
    asked, wide, longest = queries.agg(F.count("*"), F.max(F.size("vector")), F.max(squared)).first()
    if not count or not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, wide, 1)
    exact = np.float64 if max(bound, longest) < 2**52 else np.int64
    pad = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))).alias("vector")
    vectors, queries = vectors.select("vec_id", pad), queries.select("vec_id", pad)

    regions = min(MAX_REGIONS, math.ceil(count / SHARD_ROWS))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(regions).toArrow()
    routes = np.unique(_matrix(sample["vector"].combine_chunks(), float), axis=0)
    lifts = np.sqrt(np.maximum(0, bound - (routes**2).sum(axis=1)))

    def to_routes(rows: np.ndarray, lifted: np.ndarray | float) -> np.ndarray:
        squares = (rows**2).sum(axis=1)[:, None] + (routes**2).sum(axis=1) - 2 * rows @ routes.T
        return np.sqrt(np.maximum(0, squares + (np.reshape(lifted, (-1, 1)) - lifts) ** 2))

    @F.arrow_udf("struct<region:int,away:double>")
    def nearest(vector: pa.Array) -> pa.Array:
        rows = vector.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)
        away = to_routes(rows, np.sqrt(np.maximum(0, bound - (rows**2).sum(axis=1))))
        return pa.StructArray.from_arrays([pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1))], ["region", "away"])

    placed = vectors.withColumn("at", nearest("vector")).select("vec_id", "vector", "at.*")
    sizes = {r.region: (r.n, r.radius) for r in placed.groupBy("region").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    parts = F.broadcast(spark.createDataFrame([(r, math.ceil(n / SHARD_ROWS)) for r, (n, _) in sizes.items()], "region int, parts int"))
    # Rows of a shard in the order its task needs them: vectors (query 0), then queries.
    rows = ["region", "part", "query", "vec_id", "vector", "least"]
    shards = placed.join(parts, "region").withColumns({"part": F.pmod(F.xxhash64("vec_id"), "parts"), "query": F.lit(0), "least": F.lit(None).cast("long")}).select(*rows)
    radii = np.array([sizes.get(r, (0, -1.0))[1] for r in range(len(routes))])

    def visited(first: bool):
        @F.arrow_udf("array<int>")
        def regions_of(vector: pa.Array, least: pa.Array) -> pa.Array:
            rows = vector.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)
            away = to_routes(rows, 0.0)
            away[:, radii < 0] = np.inf
            home = away.argmin(axis=1)
            if first:
                return pa.array([[int(h)] for h in home], pa.list_(pa.int32()))
            score = np.array([np.nan if s is None else s for s in least.to_pylist()], dtype=float)
            own = (rows**2).sum(axis=1) + bound
            reach = np.where(np.isnan(score), np.inf, np.sqrt(np.maximum(0, own - 2 * np.nan_to_num(score))) + 1e-6 * (1 + np.sqrt(own)))
            near = (away - radii <= reach[:, None]) & (radii >= 0)
            near[np.arange(len(rows)), home] = False
            return pa.array([np.flatnonzero(x).tolist() for x in near], pa.list_(pa.int32()))

        return regions_of

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("region", "part", "query")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
                if start == end:
                    continue
                part, (region, place, asks) = batch.slice(start, end - start), keys[start].tolist()
                if shard != (region, place):
                    shard, held, tree = (region, place), [], None
                ids, vectors = part["vec_id"].to_numpy(), _matrix(part["vector"], exact)
                if not asks:
                    held.append((ids, vectors))
                    continue
                if tree is None and not held:  # a small region may leave a part without vectors
                    continue
                if tree is None:
                    tree, held = MTree(*(np.concatenate(x) for x in zip(*held, strict=True)), bound), []
                found = [(i, other, score) for i, vector, least in zip(ids.tolist(), vectors, part["least"].to_pylist(), strict=True) for score, other in tree.search(i, vector, k, least)]
                columns = list(zip(*found, strict=True)) or [(), (), ()]
                yield pa.RecordBatch.from_pydict({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    def ask(queries: DataFrame, first: bool) -> DataFrame:
        sent = queries.withColumn("region", F.explode(visited(first)("vector", "least"))).join(parts, "region")
        sent = sent.withColumns({"part": F.explode(F.expr("sequence(0L, parts - 1L)")), "query": F.lit(1)}).select(*rows)
        return shards.union(sent).repartition("region", "part").sortWithinPartitions("region", "part", "query").mapInArrow(search, schema)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    home = best(ask(queries.withColumn("least", F.lit(None).cast("long")), True)).select(*schema.replace(" long", "").split(", "), "rank").checkpoint()
    reached = home.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    rest = ask(queries.join(reached, "vec_id", "left").select("vec_id", "vector", "least"), False)
    return best(home.drop("rank").unionByName(rest)).select("query_id", "rank", "vec_id", "score")


def quantized(vector: str) -> Column:
    """Every component x as floor(256 x); NULL for a vector that is NULL or holds a NULL or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))
