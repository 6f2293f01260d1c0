"""Batch rebuild of the stored tables the dashboard reads."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickpulse.operators import trends as trend_ops
from tickpulse.operators.recent import latest_per_key
from tickpulse.plans import inputs
from tickpulse.sources.store import create_tables


def refresh_tables(spark: SparkSession, data_dir: str, root: str) -> dict:
    """Rebuild the four stored tables under ``root`` from the raw tables.

    Candles and trends are laid out by grain, so dashboard reads of one
    grain open only its folders, and sorted by symbol, so a symbol filter
    skips row groups.  Returns the ``KeyedTable`` handles.
    """
    stored = create_tables(spark, root)
    posts = inputs.parsed_posts(spark, data_dir).persist()  # one scan for three tables
    recent = latest_per_key(posts)
    stored["candles"].replace(inputs.candles(spark, data_dir))
    stored["trends"].replace(trend_ops.trends(posts))
    stored["recent_posts"].replace(recent)
    stored["trend_history"].replace(trend_ops.trends(stored["recent_posts"].read()))
    posts.unpersist()
    return stored
