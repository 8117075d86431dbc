"""Global row numbers without moving all rows into one task.

``row_number() OVER (ORDER BY ...)`` with no partition sends every row to
a single task.  Here the rows are range-partitioned on the order, numbered
within each range, and each range is offset by the sizes of the ranges
before it; only one count per range is ever gathered.  The ranged rows are
stored first: range bounds are sampled, so computing them twice could cut the
rows in two different ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import new_run_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` should be total (end with a unique column) for a
    deterministic result.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(df.sparkSession, "ranges")
    df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).write.mode("overwrite").parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    out = local.join(F.broadcast(offsets), "_range")
    return out.withColumn(name, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).drop("_range", "_local", "_offset")
