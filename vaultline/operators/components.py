"""Connected components of a large graph, by alternating star operations.

Each operation links neighbours to the least node around them, until every
component is a star around its least node.  All edges stay in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.sources.run_tables import RunTables


def connected_components(links: DataFrame, tables: RunTables, name: str) -> DataFrame:
    """``links`` (a, b) as node, component: the least node reachable.  Nodes without links are left out."""
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before, turn = tables.store(f"{name}-0", edges), None, 0
    while True:
        turn += 1
        # Large star: every larger neighbour of a node moves to the least one around that node.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = tables.store(f"{name}-{turn}-least", both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        edges = tables.store(f"{name}-{turn}-large", both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Small star: a node and its smaller neighbours move to the least of these.
        least = tables.store(f"{name}-{turn}-lower", edges.groupBy("u").agg(F.min("v").alias("m")))
        moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = tables.store(f"{name}-{turn}", moved.unionByName(least.withColumnRenamed("m", "v")).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
