"""Sharding by extendible hashing: shards that fit a byte limit.

A directory maps the leading bits of a row's hash to a shard.  It starts
with as many bits as the total size asks for; only a shard over the limit is
split on one more bit, again and again, until all fit.  Each step counts
bytes by hash prefix in a distributed aggregation, over the rows of the
oversized shards alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.sources.run_tables import RunTables


def _hash(key: list[str]) -> Column:
    return F.xxhash64(*[F.col(c) for c in key])


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def shard_directory(rows: DataFrame, key: list[str], size: Column, limit: int) -> DataFrame:
    """The directory of ``rows``: shard, depth, entry, lone_hash, shard_bytes, shard_rows.

    ``size`` gives a row's bytes (NULL counts as 0).  Rows are hashed by
    ``key``.  Rows of one hash that exceed ``limit`` together, as a single
    row over the limit does, cannot be split by any bit; they get a shard of
    their own (``lone_hash``) and never force their neighbours apart.
    ``entry`` is the prefix of ``depth`` bits that leads to the shard, with
    one ``depth`` for the whole directory; a shard may have several entries.
    An empty table has an empty directory.
    """
    tables = RunTables(rows.sparkSession, "shards")
    hashes = tables.store("hashes", rows.select(_hash(key).alias("hash"), F.coalesce(size, F.lit(0)).cast("long").alias("bytes")).groupBy("hash").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")))
    lone = hashes.where(F.col("bytes") > limit)
    pending = hashes.where(F.col("bytes") <= limit)
    total = pending.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1, total) / limit)))
    shards = []
    while True:
        sums = pending.groupBy(_prefix(depth).alias("prefix")).agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
        counted = tables.store(f"depth-{depth}", sums)
        shards.append(counted.where(F.col("shard_bytes") <= limit).withColumn("bits", F.lit(depth)))
        over = counted.where(F.col("shard_bytes") > limit)
        if over.isEmpty():
            break
        pending = pending.withColumn("prefix", _prefix(depth)).join(over.select("prefix"), "prefix", "left_semi").drop("prefix")
        depth += 1
    split = shards[0]
    for more in shards[1:]:
        split = split.unionByName(more)
    entries = F.expr(f"sequence(shiftleft(prefix, {depth} - bits), shiftleft(prefix + 1, {depth} - bits) - 1)")
    directory = split.select(
        F.concat(F.lit("h"), F.when(F.col("bits") > 0, F.lpad(F.bin("prefix"), F.col("bits"), F.lit("0"))).otherwise("")).alias("shard"),
        F.lit(depth).alias("depth"), F.explode(entries).alias("entry"), F.lit(None).cast("long").alias("lone_hash"), "shard_bytes", "shard_rows",
    )
    alone = lone.select(
        F.concat(F.lit("k"), F.hex("hash")).alias("shard"), F.lit(depth).alias("depth"), F.lit(None).cast("long").alias("entry"),
        F.col("hash").alias("lone_hash"), F.col("bytes").alias("shard_bytes"), F.col("rows").alias("shard_rows"),
    )
    return tables.store("directory", directory.unionByName(alone))


def with_shards(rows: DataFrame, key: list[str], directory: DataFrame) -> DataFrame:
    """``rows`` with their ``shard`` (any own column of that name is replaced), looked up in a directory made with the same key."""
    first = directory.select("depth").first()
    if first is None:
        return rows.withColumn("shard", F.lit(None).cast("string"))
    kept = [c for c in rows.columns if c != "shard"]
    hashed = rows.select(F.struct(*kept).alias("row"), _hash(key).alias("hash")).withColumn("entry", _prefix(first.depth))
    lone = directory.where("lone_hash is not null").select(F.col("lone_hash").alias("hash"), F.col("shard").alias("lone_shard"))
    split = directory.where("lone_hash is null").select("entry", "shard")
    found = hashed.join(lone, "hash", "left").join(split, "entry", "left")
    return found.select("row.*", F.coalesce("lone_shard", "shard").alias("shard"))
