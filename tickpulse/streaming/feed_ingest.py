"""The producer job: exchange feed messages to keyless trade topic records.

Messages without exactly eleven keys are dropped; messages missing or
garbling symbol, price, quantity or time are dropped and counted (the
``feed_ingest`` observed metrics of each progress report); trades of
symbols outside the watch set are not published.  The checkpoint makes a
restart resume without losing messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpulse.operators.feed import feed_wire_value, project_trades, trade_messages
from tickpulse.sources.topic import Topic, write_records


def published_records(feed: DataFrame, watch: DataFrame) -> DataFrame:
    """Records to publish: null key, wire-line value, and the message id.

    ``watch`` is the watch set with a ``symbol`` column.
    """
    projected = project_trades(trade_messages(feed)).observe(
        "feed_ingest",
        F.count(F.lit(1)).alias("trade_messages"),
        F.count_if(~F.col("usable")).alias("dropped_incomplete"))
    usable = feed_wire_value(projected.where("usable"))
    watched = usable.join(watch.select("symbol").distinct(), "symbol", "left_semi")
    return watched.select(F.lit(None).cast("binary").alias("key"), "value",
                          "msg_id")


def start_feed_ingest(feed: DataFrame, watch: DataFrame, topic: Topic,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the job; with ``available_now`` false it keeps running."""
    return write_records(published_records(feed, watch), topic, checkpoint, available_now)
