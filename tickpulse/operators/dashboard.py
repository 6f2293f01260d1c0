"""The dashboard's read queries over the candle, trend and post tables.

Every function takes the stored tables as DataFrames and returns a lazy
DataFrame; arguments are checked on the driver and raise ``ValueError``.
Filters on symbol, grain and time reach the Parquet scan of a stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpulse.functions.chart import candle_geometry, sentiment_color
from tickpulse.functions.text import WHITE_SPACE
from tickpulse.functions.timefn import check_grain, check_range
from tickpulse.operators.posts import score_posts
from tickpulse.operators.ranking import global_rank, top_n
from tickpulse.schemas import CANDLE_COLUMNS, ROLLUP_KEY

DEFAULT_LOOKBACK = dt.timedelta(minutes=30)


def check_symbol(symbol: str | None) -> str:
    """Symbol argument as stored: trimmed, upper case, not empty."""
    cleaned = (symbol or "").strip(WHITE_SPACE).upper()
    if not cleaned:
        raise ValueError("symbol is required")
    return cleaned


def trailing_window(trends: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Minute rows whose bucket starts at or after ``as_of - lookback``.

    There is no upper bound; ``as_of`` is a datetime or a timestamp Column.
    """
    as_of = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return trends.where((F.col("frequency") == "minute")
                        & (F.col("recorded_time") >= as_of - F.lit(lookback)))


def time_range(trends: DataFrame, start, end) -> DataFrame:
    """Minute rows whose bucket starts within ``[start, end]``, inclusive."""
    return trends.where((F.col("frequency") == "minute")
                        & F.col("recorded_time").between(F.lit(start), F.lit(end)))


def symbol_grain(rollup: DataFrame, symbol: str, grain: str) -> DataFrame:
    """Rows of one symbol at one grain; arguments are checked first."""
    symbol, grain = check_symbol(symbol), check_grain(grain)
    return rollup.where((F.col("symbol") == symbol) & (F.col("frequency") == grain))


def symbol_totals(trends: DataFrame) -> DataFrame:
    """Per symbol: summed counts and sentiment of minute trend rows."""
    minute = trends.where(F.col("frequency") == "minute")
    return (minute.groupBy("symbol")
            .agg(F.sum("count").cast("long").alias("tweet_count"),
                 F.sum("sentiment").cast("long").alias("total_sentiment")))


def post_totals(posts: DataFrame) -> DataFrame:
    """Per symbol totals straight from parsed posts.

    Equal to ``symbol_totals`` of their minute trends (every grain covers
    each post once), with one aggregation instead of two.
    """
    scored = posts if "score" in posts.columns else score_posts(posts)
    return (scored.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("tweet_count"),
                 F.sum("score").cast("long").alias("total_sentiment")))


def _ranked_order() -> list[Column]:
    return [F.desc("tweet_count"), F.asc("symbol")]


def top_symbols(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most mentioned symbols; ties keep the earlier symbol."""
    return top_n(totals, n, *_ranked_order())


def rank_symbols(totals: DataFrame) -> DataFrame:
    """Every symbol with its 1-based rank by mentions, then symbol."""
    ranked = global_rank(totals, "rank", *_ranked_order())
    return ranked.select("symbol", "tweet_count", "total_sentiment", F.col("rank").cast("int"))


def with_color(totals: DataFrame) -> DataFrame:
    return totals.select("symbol", "tweet_count",
                         sentiment_color(F.col("total_sentiment")).alias("color"))


def overview(trends: DataFrame, as_of, lookback=DEFAULT_LOOKBACK,
             symbol_limit: int = 10) -> DataFrame:
    """Most mentioned symbols of minute buckets starting at or after
    ``as_of - lookback`` (no upper bound), with their sentiment colour.

    ``as_of`` is a datetime or a timestamp Column (for example a scalar
    subquery).
    """
    recent = trailing_window(trends, as_of, lookback)
    return with_color(top_symbols(symbol_totals(recent), int(symbol_limit)))


def trending_symbols(trends: DataFrame, start: str, end: str) -> DataFrame:
    """All symbols ranked by mentions in minute buckets starting within
    ``[start, end]`` (ISO-8601 text, both ends inclusive)."""
    lo, hi = check_range(start, end)
    return with_color(symbol_totals(time_range(trends, lo, hi))).orderBy(*_ranked_order())


def sentiment_series(trends: DataFrame, symbol: str, grain: str) -> DataFrame:
    """One symbol's count and sentiment per bucket, ascending; no gap filling."""
    return (symbol_grain(trends, symbol, grain)
            .select("recorded_time", F.col("count").alias("tweet_count"),
                    "sentiment")
            .orderBy("recorded_time"))


def mention_counts(candles: DataFrame, trends: DataFrame) -> DataFrame:
    """Candles with the mention count of the same key, zero if none.

    Both sides are keyed by ``(symbol, frequency, recorded_time)``; mention
    rows without a candle give nothing.
    """
    counts = trends.select(*ROLLUP_KEY, F.col("count").alias("tweet_count"))
    joined = candles.join(counts, list(ROLLUP_KEY), "left")
    return joined.select(*CANDLE_COLUMNS,
                         F.coalesce("tweet_count", F.lit(0)).cast("long")
                         .alias("tweet_count"))


def price_vs_mentions(candles: DataFrame, trends: DataFrame, symbol: str,
                      grain: str) -> DataFrame:
    """One symbol's candles at one grain beside its mention counts."""
    joined = mention_counts(symbol_grain(candles, symbol, grain),
                            symbol_grain(trends, symbol, grain))
    return (joined.select("recorded_time", "high", "low", "open", "close",
                          "volume", "tweet_count")
            .orderBy("recorded_time"))


def mention_price_correlation(candles: DataFrame, trends: DataFrame) -> DataFrame:
    """Per symbol and grain: how mentions go with volume and sentiment with price moves.

    Pearson correlations over the candles, rounded to 6 decimals; buckets
    without a post count as zero.  Null where one of the two values never
    changes, so also for a single candle.
    """
    said = trends.select(*ROLLUP_KEY, "count", "sentiment")
    rows = candles.join(said, list(ROLLUP_KEY), "left").select(
        "symbol", "frequency", F.coalesce("count", F.lit(0)).alias("mentions"), "volume",
        F.coalesce("sentiment", F.lit(0)).alias("sentiment"), (F.col("close") - F.col("open")).alias("move"))

    def correlation(a: str, b: str) -> Column:
        changes = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        # ``corr`` itself fails on a value that never changes.
        both = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        return F.when(changes, F.round(both, 6))

    return rows.groupBy("symbol", "frequency").agg(
        F.count(F.lit(1)).alias("candles"),
        correlation("mentions", "volume").alias("volume_correlation"),
        correlation("sentiment", "move").alias("price_correlation"))


def daily_colors(trends: DataFrame) -> DataFrame:
    day = trends.where(F.col("frequency") == "day")
    return day.select("symbol", "recorded_time", "sentiment",
                      sentiment_color(F.col("sentiment")).alias("color"))


def hourly_geometry(candles: DataFrame) -> DataFrame:
    hour = candles.where(F.col("frequency") == "hour")
    return hour.select("symbol", "recorded_time", *candle_geometry(
        F.col("open"), F.col("high"), F.col("low"), F.col("close")))


def chart_series(candles: DataFrame, trends: DataFrame, symbol: str,
                 grain: str = "day", factor: float = 2.0) -> DataFrame:
    """Chart-ready series of one symbol: candles, mentions, bar shapes and
    the price domain of the whole series on every row."""
    mine = symbol_grain(candles, symbol, grain)
    series = mention_counts(mine, symbol_grain(trends, symbol, grain))
    whole = Window.partitionBy("symbol", "frequency")  # one series
    ranged = (series.withColumn("domain_min", factor * F.min("low").over(whole))
              .withColumn("domain_max", factor * F.max("high").over(whole)))
    return (ranged.select(
        "recorded_time", "open", "high", "low", "close", "volume",
        "tweet_count",
        *candle_geometry(F.col("open"), F.col("high"), F.col("low"),
                         F.col("close")),
        "domain_min", "domain_max")
        .orderBy("recorded_time"))


def approx_top_symbols(posts: DataFrame, n: int = 10, cells: int = 1 << 16) -> DataFrame:
    """The ``n`` most mentioned symbols with their counts, without a table of all symbols.

    A count sketch of ``cells`` hash cells bounds every symbol from above by its
    cell.  The symbols of the fullest cells give the least count that matters;
    only symbols in cells that reach it are counted, however many others exist.
    """
    cell = F.pmod(F.xxhash64("symbol"), F.lit(cells))
    sketch = {row["cell"]: row["count"] for row in posts.groupBy(cell.alias("cell")).count().collect()}

    def counted(chosen: list[int]) -> DataFrame:
        return top_n(posts.where(cell.isin(chosen)).groupBy("symbol").count(), n, F.desc("count"), F.asc("symbol"))

    fullest = sorted(sketch, key=sketch.get, reverse=True)[:n]
    least = counted(fullest).agg(F.min("count"), F.count("*")).first()
    enough = least[0] if least[1] == n else 0
    top = counted([cell for cell, total in sketch.items() if total >= enough])
    return top.select("symbol", F.col("count").cast("double").alias("approx_count"))
