"""OHLCV candles per symbol and calendar bucket, mergeable across batches.

Trades are ordered by ``(trade_time_ms, price)``: open is the price of the
first trade, close of the last.  Stored candles keep the trade time of
their first and last trade (``open_ms``, ``close_ms``), so two partial
candles of the same bucket merge exactly: the open of the earlier first
trade, the close of the later last trade, max high, min low, summed volume.

Plan shape for several grains: trades are brought together by symbol and UTC
day and folded into minute candles, then every grain is folded from the minute
candles in a single fan-out aggregation.  Minute buckets never straddle an hour,
day, week, month or year, so the fold is exact, and the trade scan and its
shuffle run once.  As a task holds whole days of a symbol, the second shuffle
moves each hour and day candle once, not once for nearly every minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpulse.functions.timefn import bucket_start, check_grain, epoch_ms_to_time
from tickpulse.schemas import (CANDLE_COLUMNS, GRAINS, ROLLUP_KEY)

#: Candles of several grains are built in at least so many tasks, also in a session set to few, which bounds what one holds.
LEAST_TASKS = 200


def _ohlcv(grouped_first, grouped_last, high, low, volume):
    return [
        F.min(grouped_first).alias("_first"),
        F.max(grouped_last).alias("_last"),
        F.max(high).alias("high"),
        F.min(low).alias("low"),
        F.sum(volume).alias("volume"),
    ]


def _finish(agg: DataFrame, then_by=(), together=()) -> DataFrame:
    return agg.select(
        *ROLLUP_KEY, *together,
        F.col("_first.price").alias("open"), "high", "low",
        F.col("_last.price").alias("close"), "volume",
        *(F.col(f"{end}.{name}").alias(f"{side}_{name}")
          for name in ("ms", *then_by) for end, side in (("_first", "open"), ("_last", "close"))))


def trade_candles(trades: DataFrame, grain: str, then_by=(), together=()) -> DataFrame:
    """Stored-form candles of one grain straight from decoded trades.

    ``then_by`` names columns that order trades of one millisecond before their
    price does, such as the exchange's trade id.  The candle then keeps them too,
    as ``open_...`` and ``close_...``, for its merge.  ``together`` names columns by
    which trades are already dealt out to tasks and that all trades of a candle share.
    """
    check_grain(grain)
    ts = epoch_ms_to_time(F.col("trade_time_ms"))
    # Trades are sorted for this aggregation, so they only get the columns that it groups by.
    t = (trades.where(ts.isNotNull())
         .select("symbol", F.lit(grain).alias("frequency"), bucket_start(ts, grain).alias("recorded_time"),
                 "trade_time_ms", *then_by, "price", "quantity", *together))
    order = F.struct(F.col("trade_time_ms").alias("ms"), *then_by, "price")
    agg = t.groupBy(*ROLLUP_KEY, *together).agg(*_ohlcv(order, order, "price", "price", "quantity"))
    return _finish(agg, then_by, together)


def merge_candles(*stored: DataFrame, then_by=()) -> DataFrame:
    """Fold stored-form candles sharing a key into one candle per key.

    Any split of the trades into batches, merged in any order, gives the
    candles of one pass over all trades.
    """
    union = stored[0]
    for other in stored[1:]:
        union = union.unionByName(other)
    first, last = (F.struct(*(F.col(f"{side}_{name}").alias(name) for name in ("ms", *then_by)),
                            F.col(side).alias("price")) for side in ("open", "close"))
    agg = union.groupBy(*ROLLUP_KEY).agg(
        *_ohlcv(first, last, "high", "low", "volume"))
    return _finish(agg, then_by)


def _fold(rows: DataFrame, then_by=(), together=()) -> DataFrame:
    """One stored-form candle for each key, from candles of trades at different times."""
    return rows.groupBy(*ROLLUP_KEY, *together).agg(
        F.min_by("open", "open_ms").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "close_ms").alias("close"), F.sum("volume").alias("volume"),
        F.min("open_ms").alias("open_ms"), F.max("close_ms").alias("close_ms"),
        *(pick(f"{side}_{name}", f"{side}_ms").alias(f"{side}_{name}")
          for name in then_by for pick, side in ((F.min_by, "open"), (F.max_by, "close"))))


def regrain_candles(finer: DataFrame, grains, then_by=(), together=()) -> DataFrame:
    """Coarser-grain candles folded from finer stored-form candles of one grain, one for each key.

    Each finer candle is restamped with the bucket of every target grain
    (one row per grain), then all grains merge in one aggregation.  The finer
    candles of a symbol hold trades of different times, so the first trade is
    known by its time alone.  That keeps every running value a plain number, which
    Spark folds in a hash map: restamped rows are never sorted or held one by one.
    Candles that differ in the columns ``together`` stay apart.
    """
    buckets = F.array(*[
        F.struct(F.lit(g).alias("frequency"),
                 bucket_start(F.col("recorded_time"), g).alias("recorded_time"))
        for g in grains])
    fanned = finer.select(
        "symbol", F.inline(buckets),
        *(name for name in finer.columns if name not in ROLLUP_KEY))
    return _fold(fanned, then_by, together)


def candles(trades: DataFrame, grains=GRAINS, then_by=()) -> DataFrame:
    """Stored-form candles of decoded trades at each of ``grains``, stacked.

    Buckets of different grains that start together stay separate rows.
    All grains, minute included, come out of one merge aggregation, so the
    result is hash-partitioned by the candle key and joins with trends
    (partitioned the same way) without another shuffle.
    """
    grains = tuple(check_grain(g) for g in grains)
    if len(grains) == 1:
        return trade_candles(trades, grains[0], then_by)
    day = bucket_start(epoch_ms_to_time(F.col("trade_time_ms")), "day")
    # With their number given, Spark does not join partitions: trades are small when shuffled, but not when sorted.
    parts = max(LEAST_TASKS, int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = (trades.select("symbol", "trade_time_ms", *then_by, "price", "quantity", day.alias("_day"))
             .where("_day is not null").repartition(parts, "symbol", "_day"))
    # Folded day by day where the trades lie, so that each task passes on few candles.
    daily = regrain_candles(trade_candles(dealt, "minute", then_by, ("_day",)), grains, then_by, ("_day",))
    return _fold(daily.drop("_day").repartition(parts, *ROLLUP_KEY), then_by)


def public(stored: DataFrame) -> DataFrame:
    """Candles as readers see them: without the merge order keys, sorted by key within each partition.

    Spark leaves the sort out where a join or another shuffle follows.
    """
    return stored.select(*CANDLE_COLUMNS).sortWithinPartitions(*ROLLUP_KEY)


def price_domain(candles_df: DataFrame, factor: float = 2.0) -> DataFrame:
    """Chart price range per series: factor times lowest low and highest high."""
    return (candles_df.groupBy("symbol", "frequency")
            .agg((F.min("low") * factor).alias("domain_min"),
                 (F.max("high") * factor).alias("domain_max")))
