"""Consistency audits over the stored rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grain_totals(candles: DataFrame, trends: DataFrame) -> DataFrame:
    """Per symbol and grain: total volume, mentions and sentiment.

    Every grain covers the same trades and posts, so a symbol's six rows
    must agree; a symbol without trades has null volume, one without posts
    null mentions.
    """
    volume = candles.groupBy("symbol", "frequency").agg(
        F.sum("volume").alias("total_volume"))
    mentions = trends.groupBy("symbol", "frequency").agg(
        F.sum("count").cast("long").alias("mention_count"),
        F.sum("sentiment").cast("long").alias("total_sentiment"))
    return volume.join(mentions, ["symbol", "frequency"], "full_outer").select(
        "symbol", "frequency", "total_volume", "mention_count",
        "total_sentiment")
