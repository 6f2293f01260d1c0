"""Mention counts and net lexicon sentiment per symbol and calendar bucket.

Each scored post fans out into one row per grain and a single aggregation
keyed by ``(symbol, frequency, recorded_time)`` sums them; counts and sums
aggregate partially before the shuffle, so a hot symbol costs one row per
bucket per map task.  Totals are plain sums, so partial trends of any
batches merge by adding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpulse.functions.timefn import check_grain, grain_buckets
from tickpulse.operators.posts import score_posts
from tickpulse.schemas import GRAINS, ROLLUP_KEY


def trends(posts: DataFrame, grains=GRAINS) -> DataFrame:
    """Count and net sentiment of parsed posts at each of ``grains``."""
    grains = tuple(check_grain(g) for g in grains)
    scored = posts if "score" in posts.columns else score_posts(posts)
    fanned = scored.select(
        "symbol", "score", F.inline(grain_buckets(F.col("recorded_time"), grains)))
    return fanned.groupBy(*ROLLUP_KEY).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("score").cast("long").alias("sentiment"))


def merge_trends(*parts: DataFrame) -> DataFrame:
    """Add trend rows sharing a key; rows on one side only are kept."""
    union = parts[0]
    for other in parts[1:]:
        union = union.unionByName(other)
    return union.groupBy(*ROLLUP_KEY).agg(
        F.sum("count").cast("long").alias("count"),
        F.sum("sentiment").cast("long").alias("sentiment"))


def regrain_trends(minutes: DataFrame, grains=GRAINS) -> DataFrame:
    """Trends at each of ``grains``, added up from minute trends."""
    return merge_trends(minutes.select(
        "symbol", F.inline(grain_buckets(F.col("recorded_time"), grains)), "count", "sentiment"))


def touched_by(trend_table: DataFrame, posts: DataFrame, grains=GRAINS) -> DataFrame:
    """Trend rows of every bucket holding at least one of ``posts``."""
    keys = (posts.select("symbol", F.inline(grain_buckets(F.col("recorded_time"),
                                                           grains)))
            .distinct())
    return trend_table.join(keys, list(ROLLUP_KEY), "left_semi")
