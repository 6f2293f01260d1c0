"""Ordering helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows by ``order``; each task keeps its own top ``n``."""
    return df.orderBy(*order).limit(n)


def running_total(df: DataFrame, name: str, value: Column, *order: Column) -> DataFrame:
    """Add the sum of ``value`` over all rows up to each one in a total ``order``.

    Rows are range-partitioned and sorted once, and that result is written to
    the checkpoint folder: partition sums and rows come from the same
    partitions, however the plan around them is optimised or retried.
    """
    part, place = F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")
    placed = (df.withColumn("_value", value).repartitionByRange(*order).sortWithinPartitions(*order)
              .select("*", part, place).checkpoint())
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.sum("_value").alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    total = (F.col("_before") + F.sum("_value").over(inside)).alias(name)
    return placed.join(F.broadcast(offsets), "_part").select(*df.columns, total)  # one row per partition


def global_rank(df: DataFrame, rank_col: str, *order: Column) -> DataFrame:
    """Add 1-based consecutive ranks by a total ``order``, without one task."""
    return running_total(df, rank_col, F.lit(1), *order)
