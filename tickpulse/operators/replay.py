"""Answer every valid logged dashboard request in one batch.

Many requests ask the same thing, so each distinct question is answered once.
The result is long and has two kinds of rows: part ``request`` names the
question of every valid request, also where the answer is empty; parts
``symbols``, ``posts``, ``series`` and ``candles`` hold the answers, one row per
answer row.  Columns that a part does not use are null.

An overview is answered as of its arrival time: the most mentioned symbols of
the 30 minutes before, and the newest posts up to then, however old.  The other
questions name their own range and are answered from all stored rows.

Work on a question is turned into equi-joins on stored keys:

- an overview expands into the (at most 31) minute buckets of its window;
- its posts are found by position: posts are numbered by age once, and a request
  needs the numbers right below its own place in that order;
- a trending range is covered by the fewest stored buckets (whole days, then
  whole hours, then minutes at the edges); each covering bucket's totals equal
  the sum of its minutes, so the answer is exact;
- series and correlation requests join their symbol and grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickpulse.functions.chart import sentiment_color
from tickpulse.functions.text import display_symbol
from tickpulse.operators.ranking import global_rank, running_total
from tickpulse.operators.requests import classified

DEFAULT_LIMIT = 10
LOOKBACK_MINUTES = 30
NO_LIMIT = 2 ** 63 - 1

_PIECE = T.ArrayType(T.StructType([
    T.StructField("frequency", T.StringType()),
    T.StructField("recorded_time", T.TimestampType()),
]))

ANSWER_COLUMNS = (
    ("question", "string"), ("endpoint", "string"), ("part", "string"),
    ("request_id", "bigint"), ("position", "bigint"), ("symbol", "string"),
    ("recorded_time", "timestamp"), ("tweet_count", "bigint"),
    ("sentiment", "bigint"), ("color", "string"), ("content", "string"),
    ("open", "double"), ("high", "double"), ("low", "double"),
    ("close", "double"), ("volume", "double"),
)


def _step(unit: str) -> Column:
    return F.expr(f"INTERVAL 1 {unit.upper()}")


def _ceil(ts: Column, unit: str) -> Column:
    start = F.date_trunc(unit, ts)
    return F.when(start == ts, start).otherwise(start + _step(unit))


def _buckets(grain: str, start: Column, stop: Column) -> Column:
    """Bucket starts of ``grain`` in ``[start, stop)`` (aligned bounds)."""
    step = _step(grain)
    seq = F.sequence(start, F.greatest(start, stop - step), step)
    pieces = F.transform(seq, lambda t: F.struct(F.lit(grain).alias("frequency"),
                                                 t.alias("recorded_time")))
    return F.when(start < stop, pieces).otherwise(F.array().cast(_PIECE))


def _hours_and_minutes(lo: Column, hi: Column) -> Column:
    h_lo, h_hi = _ceil(lo, "hour"), F.date_trunc("hour", hi)
    split = F.concat(_buckets("minute", lo, h_lo), _buckets("hour", h_lo, h_hi),
                     _buckets("minute", h_hi, hi))
    return F.when(h_lo < h_hi, split).otherwise(_buckets("minute", lo, hi))


def cover(lo: Column, hi: Column) -> Column:
    """Fewest day, hour and minute buckets exactly covering minutes in
    ``[lo, hi)`` (both minute-aligned)."""
    d_lo, d_hi = _ceil(lo, "day"), F.date_trunc("day", hi)
    split = F.concat(_hours_and_minutes(lo, d_lo), _buckets("day", d_lo, d_hi),
                     _hours_and_minutes(d_hi, hi))
    return F.when(d_lo < d_hi, split).otherwise(_hours_and_minutes(lo, hi))


def _limit(c: Column) -> Column:
    """A limit argument as a number; more digits than a long holds mean no limit."""
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit(DEFAULT_LIMIT)) \
        .otherwise(F.coalesce(c.try_cast("long"), F.lit(NO_LIMIT)))


def _answer(df: DataFrame, **cols: Column) -> DataFrame:
    return df.select(*[(cols[name] if name in cols else F.col(name)
                        if name in df.columns else F.lit(None)).cast(kind).alias(name)
                       for name, kind in ANSWER_COLUMNS])


def _ranked_symbols(pieces: DataFrame, trends: DataFrame) -> DataFrame:
    """Symbols of each question by mentions, with their position.

    All questions are ranked in one distributed order; a position counts from
    its question's first rank, so no task holds all symbols of a question.
    """
    totals = (pieces.join(trends, ["frequency", "recorded_time"])
              .groupBy("question", "endpoint", "limit", "symbol")
              .agg(F.sum("count").alias("tweet_count"), F.sum("sentiment").alias("sentiment")))
    ranked = running_total(totals, "place", F.lit(1), F.asc("question"), F.desc("tweet_count"), F.asc("symbol"))
    first = ranked.groupBy("question").agg(F.min("place").alias("first"))
    return (ranked.join(first, "question")
            .withColumn("position", F.col("place") - F.col("first") + 1)
            .where(F.col("position") <= F.col("limit")))


def _newest_posts(overviews: DataFrame, recent: DataFrame) -> DataFrame:
    """The newest posts up to each overview's time, newest first.

    Only the keys of posts are numbered; texts are read for the posts chosen.
    """
    posts = global_rank(recent.select("symbol", "recorded_time"), "number", F.asc("recorded_time"), F.desc("symbol"))
    # How many posts stand before each request: both in one order, posts first at equal times.
    times = recent.select("recorded_time", F.lit(None).cast("string").alias("question"),
                          F.lit(0).cast("long").alias("tweet_limit"), F.lit(1).alias("post"))
    asked = overviews.select(F.col("as_of").alias("recorded_time"), "question", "tweet_limit", F.lit(0).alias("post"))
    placed = running_total(times.unionByName(asked), "before", F.col("post"),
                           F.asc("recorded_time"), F.desc("post"), F.asc("question")).where("post = 0")
    taken = F.least("tweet_limit", "before")
    wanted = placed.where(taken > 0).select(
        "question", F.posexplode(F.sequence(F.col("before"), F.col("before") - taken + 1, F.lit(-1))))
    return (wanted.select("question", (F.col("pos") + 1).alias("position"), F.col("col").alias("number"))
            .join(posts, "number").join(recent, ["symbol", "recorded_time"]).withColumn("endpoint", F.lit("overview")))


def replay(log: DataFrame, candles: DataFrame, trends: DataFrame,
           recent: DataFrame) -> DataFrame:
    """Answers of every valid request in ``log`` (see module docstring)."""
    asked = classified(log).where("valid").select(
        "request_id", "endpoint", F.col("received_at"), "start_ts", "end_ts", "frequency",
        display_symbol(F.col("path_symbol")).alias("symbol"),
        _limit(F.col("symbol_limit")).alias("limit"), _limit(F.col("tweet_limit")).alias("tweet_limit"))
    kind = F.col("endpoint")
    asked = asked.withColumn("question", F.concat_ws(
        "|", kind, F.when(kind == "overview", F.concat_ws("|", "received_at", "limit", "tweet_limit"))
        .when(kind == "trending_symbols", F.concat_ws("|", "start_ts", "end_ts"))
        .otherwise(F.concat_ws("|", "frequency", "symbol"))))
    questions = asked.drop("request_id").dropDuplicates(["question"])

    overviews = questions.where(kind == "overview").withColumn("as_of", F.col("received_at"))
    lo = _ceil(F.col("as_of") - F.expr(f"INTERVAL {LOOKBACK_MINUTES} MINUTES"), "minute")
    hi = F.date_trunc("minute", F.col("as_of")) + _step("minute")
    windows = overviews.select("question", "endpoint", "limit", F.inline(_buckets("minute", lo, hi)))

    lo, hi = _ceil(F.col("start_ts"), "minute"), F.date_trunc("minute", F.col("end_ts")) + _step("minute")
    ranges = questions.where(kind == "trending_symbols").select(
        "question", "endpoint", F.lit(NO_LIMIT).alias("limit"), F.inline(cover(lo, hi)))
    symbols = _ranked_symbols(windows.unionByName(ranges), trends)

    one = questions.select("question", "endpoint", "symbol", "frequency")
    series = one.where(kind == "symbol_sentiment_series").join(trends, ["symbol", "frequency"])
    counts = trends.select("symbol", "frequency", "recorded_time", F.col("count").alias("tweet_count"))
    beside = candles.join(counts, ["symbol", "frequency", "recorded_time"], "left")
    prices = one.where(kind == "price_vs_mentions").join(beside, ["symbol", "frequency"])

    none = F.lit(None)
    return (_answer(asked, part=F.lit("request"), symbol=none)
            .unionByName(_answer(symbols, part=F.lit("symbols"), color=sentiment_color(F.col("sentiment"))))
            .unionByName(_answer(_newest_posts(overviews, recent), part=F.lit("posts")))
            .unionByName(_answer(series, part=F.lit("series"), tweet_count=F.col("count")))
            .unionByName(_answer(prices, part=F.lit("candles"), tweet_count=F.coalesce("tweet_count", F.lit(0)))))
