"""Prices as of given times, without putting a symbol's whole history into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MS = 3_600_000


def price_as_of(moments: DataFrame, trades: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Add to each moment the ``price`` of its symbol's last trade at or before ``at_ms``, null if none.

    Trades are ordered by ``(trade_time_ms, price)``.  Moments and trades meet in
    blocks of ``block_ms``; what holds at the start of a block comes from the last
    trades of earlier blocks, of which there is one row each.
    """
    block = lambda ms: F.floor(F.col(ms) / block_ms).alias("_block")
    ticks = trades.groupBy("symbol", F.col("trade_time_ms").alias("at_ms")).agg(F.max("price").alias("_tick"))
    ticks = ticks.select("*", block("at_ms"))
    asked = moments.select("*", block("at_ms"))

    closing = ticks.groupBy("symbol", "_block").agg(F.max(F.struct("at_ms", "_tick"))["_tick"].alias("_closing"))
    blocks = closing.unionByName(asked.select("symbol", "_block", F.lit(None).cast("double").alias("_closing")).distinct())
    blocks = blocks.groupBy("symbol", "_block").agg(F.max("_closing").alias("_closing"))
    earlier = Window.partitionBy("symbol").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    opening = blocks.select("symbol", "_block", F.last("_closing", ignorenulls=True).over(earlier).alias("_opening"))

    so_far = Window.partitionBy("symbol", "_block").orderBy("at_ms").rangeBetween(Window.unboundedPreceding, 0)
    both = asked.withColumn("_asked", F.lit(True)).unionByName(ticks, allowMissingColumns=True)
    found = both.withColumn("_last", F.max(F.when(F.col("_tick").isNotNull(), F.struct("at_ms", "_tick"))).over(so_far))
    return (found.where("_asked").join(opening, ["symbol", "_block"], "left")
            .select(*moments.columns, F.coalesce("_last._tick", "_opening").alias("price")))
