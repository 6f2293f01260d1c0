"""Candles straight from the exchange feed, kept current message by message.

The exchange may deliver a trade again at any time, so the stream remembers the
id of every trade it has counted.  Spark keeps these ids as keyed state beside
the checkpoint, spread over the shuffle partitions; RocksDB holds them on disk,
so they need not fit in memory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickpulse.operators.candles import candles, merge_candles
from tickpulse.operators.feed import project_trades, trade_messages
from tickpulse.operators.trades import on_watchlist
from tickpulse.schemas import EXCHANGE_CANDLE, GRAINS, ROLLUP_KEY
from tickpulse.streaming.batches import BatchedTable

ORDER = ("trade_id",)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_candle_output(spark: SparkSession, root: str) -> BatchedTable:
    """The candle table of the job; ``read`` gives one candle per key."""
    return BatchedTable(spark, f"{root.rstrip('/')}/candles", EXCHANGE_CANDLE, ROLLUP_KEY,
                        partial(merge_candles, then_by=ORDER))


def start_feed_candles(feed: DataFrame, symbols: DataFrame, root: str, checkpoint: str | None = None,
                       grains=GRAINS, available_now: bool = True) -> StreamingQuery:
    """Fold a stream of feed messages into candles of the listed ``symbols``, each trade once.

    Trades of one millisecond follow the exchange's trade id, whichever batch
    brought them.  Messages with one trade id are taken as copies: the first to
    arrive counts.
    """
    spark = feed.sparkSession
    table = feed_candle_output(spark, root)
    traded = project_trades(trade_messages(feed)).where("usable and trade_id is not null")
    once = (on_watchlist(traded, symbols).select("symbol", "trade_id", "price", "quantity", "trade_time_ms")
            .dropDuplicates(["symbol", "trade_id"]))
    writer = (once.writeStream.foreachBatch(lambda batch, number: table.write(candles(batch, grains, ORDER), number))
              .option("checkpointLocation", checkpoint or f"{root.rstrip('/')}/_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # a query keeps the settings it started with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, usual)
