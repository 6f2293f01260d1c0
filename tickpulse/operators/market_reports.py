"""Reports that set social posts beside market moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpulse.operators.asof import price_as_of
from tickpulse.operators.posts import score_posts

#: Calendar days that tell what is usual for a symbol, and the spreads above it that make a surge.
USUAL_DAYS = 28
SURGE_SPREADS = 3
HORIZON_HOURS = {"hour": 1, "day": 24, "week": 168}
WORD = r"[\p{L}\p{M}\p{N}]+"


def daily_movers(day_candles: DataFrame, day_trends: DataFrame, most: int = 10) -> DataFrame:
    """For each day, the symbols whose close moved most since their previous close, up or down.

    Candles without a positive close are passed over.  Ties go to the earlier symbol.
    """
    history = Window.partitionBy("symbol").orderBy("recorded_time")
    moved = (day_candles.where("close > 0")
             .select("symbol", "recorded_time", "close", F.lag("close").over(history).alias("previous_close"))
             .where("previous_close is not null")
             .withColumn("price_change", F.col("close") / F.col("previous_close") - 1))
    place = F.row_number().over(Window.partitionBy("recorded_time").orderBy(F.abs("price_change").desc(), "symbol"))
    ranked = moved.withColumn("rank", place).where(F.col("rank") <= most)
    mentions = day_trends.select("symbol", "recorded_time", "count", "sentiment")
    return ranked.join(mentions, ["symbol", "recorded_time"], "left").select(
        "recorded_time", "rank", "symbol", "previous_close", "close", "price_change",
        F.coalesce("count", F.lit(0)).alias("tweet_count"), F.coalesce("sentiment", F.lit(0)).alias("sentiment"))


def mention_surges(day_trends: DataFrame, day_candles: DataFrame) -> DataFrame:
    """Days on which a symbol was mentioned far more than in the 28 days before.

    Days without mentions count 0.  The comparison is made in whole numbers: with
    sum S and sum of squares Q over n days, ``c > S/n + k * spread`` says that
    ``nc - S`` is positive and its square exceeds ``k * k * (nQ - S * S)``.
    """
    whole = lambda column: column.cast("decimal(18,0)")
    before = (Window.partitionBy("symbol").orderBy(F.unix_date(F.to_date("recorded_time")))
              .rangeBetween(-USUAL_DAYS, -1))
    count = whole(F.col("count"))
    summed = day_trends.select(
        "symbol", "recorded_time", "count", "sentiment",
        whole(F.coalesce(F.sum("count").over(before), F.lit(0))).alias("s"),
        F.coalesce(F.sum(count * count).over(before), F.lit(0)).alias("q"))
    above = whole(USUAL_DAYS * F.col("count") - F.col("s"))
    first_day = day_trends.agg(F.min("recorded_time")).scalar()
    surges = summed.where(
        (F.col("recorded_time") >= first_day + F.expr(f"interval {USUAL_DAYS} days")) & (above > 0)
        & (above * above > SURGE_SPREADS ** 2 * (USUAL_DAYS * F.col("q") - F.col("s") * F.col("s"))))
    change = F.when(F.col("open") > 0, F.col("close") / F.col("open") - 1)
    moves = day_candles.select("symbol", "recorded_time", change.alias("price_change"))
    return surges.join(moves, ["symbol", "recorded_time"], "left").select(
        "symbol", "recorded_time", F.col("count").alias("tweet_count"),
        (F.col("s").cast("double") / USUAL_DAYS).alias("usual"), "sentiment", "price_change")


def post_price_reaction(recent_posts: DataFrame, trades: DataFrame) -> DataFrame:
    """How prices moved within an hour, a day and a week of posts, by symbol and sentiment.

    A post counts for a horizon if its symbol was traded before the post and still
    is traded at the horizon's end or later.
    """
    priced = trades.where("price > 0 and trade_time is not null")
    post = ["symbol", "recorded_time", "score"]
    hours = F.map_from_arrays(F.array(*map(F.lit, ["now", *HORIZON_HOURS])), F.array(*map(F.lit, [0, *HORIZON_HOURS.values()])))
    moments = score_posts(recent_posts).select(*post, F.explode(hours).alias("horizon", "hours")).select(
        *post, "horizon", (F.unix_millis("recorded_time") + F.col("hours") * 3_600_000).alias("at_ms"))
    answered = price_as_of(moments, priced).groupBy(*post).agg(
        F.max(F.when(F.col("horizon") == "now", F.col("price"))).alias("before"),
        F.map_from_entries(F.collect_list(F.when(F.col("price").isNotNull(), F.struct("horizon", "price")))).alias("after"))
    ends = F.array(*(F.struct(F.lit(name).alias("horizon"), F.lit(span).alias("hours"), F.col("after")[name].alias("after"))
                     for name, span in HORIZON_HOURS.items()))
    last_trade = priced.groupBy("symbol").agg(F.max("trade_time_ms").alias("last_ms"))
    counted = (answered.where("before is not null").select(*post, "before", F.inline(ends)).join(last_trade, "symbol")
               .where(F.col("last_ms") * 1_000 >= F.unix_micros("recorded_time") + F.col("hours") * 3_600_000_000))
    return counted.groupBy("symbol", "horizon", "score").agg(
        F.count("*").alias("posts"), F.count_if(F.col("after") > F.col("before")).alias("rises"),
        F.count_if(F.col("after") < F.col("before")).alias("falls"),
        F.avg(F.col("after") / F.col("before") - 1).alias("mean_change"))


def symbol_talking_points(recent_posts: DataFrame, most: int = 10) -> DataFrame:
    """The words that most set a symbol's posts apart from all other posts.

    A word counts once for each post.  Counts of a word by symbol are summed before
    symbols are compared, so a frequent word is one row for each symbol.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("content"), F.lit(WORD), F.lit(0)))
    counts = recent_posts.select("symbol", F.explode(words).alias("word")).groupBy("symbol", "word").agg(
        F.count("*").alias("posts"))
    sizes = recent_posts.groupBy("symbol").agg(F.count("*").alias("size"))
    others = F.lit(recent_posts.agg(F.count("*")).scalar()) - F.col("size")
    elsewhere = F.sum("posts").over(Window.partitionBy("word")) - F.col("posts")
    shares = counts.withColumn("elsewhere", elsewhere).join(sizes, "symbol").select(
        "symbol", "word", "posts", (F.col("posts") / F.col("size")).alias("share"),
        F.when(others > 0, F.col("elsewhere") / others).otherwise(0.0).alias("other_share"))
    leading = shares.withColumn("lead", F.round(F.col("share") - F.col("other_share"), 9)).where("lead > 0")
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("lead"), "word"))
    return leading.withColumn("rank", place).where(F.col("rank") <= most).select(
        "symbol", "rank", "word", "posts", "share", "other_share", "lead")
