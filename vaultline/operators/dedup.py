"""One row per business key.

Every helper is a single ``groupBy`` with a ``max_by``/``min_by``
aggregate, so Spark combines rows map-side before the shuffle: a key
repeated millions of times (or the NULL key, which forms one group) costs
one row per partition in the exchange, not millions.  Such an aggregate
sorts whole rows; :func:`latest_per_rare_repeat` spares a large table that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


# Most hashes of repeated keys that are broadcast; with more of them Spark picks the join.
BROADCAST_HASHES = 4_000_000


def _orderable(dt: DataType) -> bool:
    if isinstance(dt, MapType):
        return False
    if isinstance(dt, ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def _pick(df: DataFrame, keys: list[str] | str, order: Column | None, largest: bool) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    if all(_orderable(f.dataType) for f in df.schema.fields):
        # One struct serves as value and tie-break, so every row travels once.
        row = F.struct((order if order is not None else F.lit(0)).alias("_order"), F.struct(*df.columns).alias("row"))
        best = (F.max if largest else F.min)(row)
        return df.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(best.alias("best")).select("best.row.*")
    row = F.struct(*[F.col(c) for c in df.columns])
    tie_break = [F.col(f.name) for f in df.schema.fields if _orderable(f.dataType)]
    rank = F.struct(*(([order.alias("ord")] if order is not None else []) + tie_break))
    agg = F.max_by(row, rank) if largest else F.min_by(row, rank)
    return df.groupBy(*keys).agg(agg.alias("best")).select("best.*")


def latest_per_key(df: DataFrame, keys: list[str] | str, order: Column | None = None) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` value, whole.

    NULL keys form one group.  A NULL ``order`` counts as the oldest.  Ties
    on ``order`` (and ``order=None``) are broken by the row's own values,
    so the choice is deterministic and independent of partitioning.
    """
    return _pick(df, keys, order, largest=True)


def latest_per_rare_repeat(df: DataFrame, key: str, order: Column | None = None) -> DataFrame:
    """The rows of :func:`latest_per_key` for a large stored table most of whose keys occur once.

    A row whose key's hash occurs once is the only one of its key and stays
    where it was read; only the others are sorted and shuffled.  ``df`` is read
    three times, the first time for its keys alone.
    """
    hashes = df.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = hashes.where(F.col("_rows") > 1).select("_hash").checkpoint(eager=True)
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    is_repeated = F.xxhash64(df[key]) == repeated["_hash"]
    several = df.join(repeated, is_repeated, "left_semi")
    return df.join(repeated, is_repeated, "left_anti").unionByName(latest_per_key(several, key, order))


def any_per_key(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """Keep one whole row per key (NULL keys form one group), chosen deterministically."""
    return _pick(df, keys, None, largest=True)


def earliest_per_key(df: DataFrame, keys: list[str] | str, order: Column) -> DataFrame:
    """Keep, per key, the row with the smallest non-NULL ``order`` value."""
    return _pick(df.where(order.isNotNull()), keys, order, largest=False)
