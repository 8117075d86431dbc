"""A blocked Bloom filter, sized by its keys, built and probed with column expressions.

A key sets four bits of one 64-bit block, so a probe looks at one block only.
Blocks are broadcast in rows of many, which costs little more than their bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter for each key, and its most 64-bit blocks (64 MB, enough for
#: 33 million keys): a longer list lets more keys through to the exact join.
BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 23
#: Blocks in a broadcast row.
ROW_BLOCKS = 256


def _bits(key: Column) -> Column:
    h = F.xxhash64(F.lit("bits"), key)
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def with_possible_hit(candidates: DataFrame, entries: DataFrame, key: str, out: str, entry_key: str | None = None) -> DataFrame:
    """``candidates`` with a boolean ``out``: false only if ``key`` is none of the entries' keys."""
    entry_key = entry_key or key
    blocks = min(MAX_BLOCKS, max(1, -(-entries.count() * BITS_PER_KEY // 64)))
    place, row = _block(F.col(entry_key), blocks), F.col("_block") / ROW_BLOCKS
    filled = entries.where(F.col(entry_key).isNotNull()).groupBy(place.alias("_block")).agg(F.bit_or(_bits(F.col(entry_key))).alias("_set"))
    rows = filled.groupBy(F.floor(row).cast("int").alias("_row")).agg(F.map_from_entries(F.collect_list(F.struct(F.col("_block") % ROW_BLOCKS, "_set"))).alias("_sets"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(ROW_BLOCKS - 1)), lambda i: F.coalesce(F.try_element_at("_sets", i), F.lit(0).cast("long")))
    own = _block(F.col(key), blocks)
    probed = candidates.withColumn("_row", F.floor(own / ROW_BLOCKS).cast("int")).join(F.broadcast(rows.select("_row", dense.alias("_sets"))), "_row", "left")
    found = F.col("_sets")[own % ROW_BLOCKS].bitwiseAND(_bits(F.col(key))) == _bits(F.col(key))
    return probed.select(*candidates.columns, F.coalesce(found & F.col(key).isNotNull(), F.lit(False)).alias(out))


def possible_hits(candidates: DataFrame, entries: DataFrame, key: str = "key") -> DataFrame:
    """The candidates whose key may be among the entries' keys (never loses one that is)."""
    return with_possible_hit(candidates, entries, key, "_hit").where("_hit").drop("_hit")
