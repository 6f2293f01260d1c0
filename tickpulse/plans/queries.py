"""The catalogue of jobs, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw tables (``trade_records``, ``post_records``,
``feed_messages``, ``watchlist``, ``api_requests``).  Jobs that write
(sinks, streams, tables) do so in a fresh folder under the cluster's
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.sentiment import lexicon_score
from tickpulse.functions.timefn import archive_folder, check_range, grain_buckets
from tickpulse.operators import candles as candle_ops
from tickpulse.operators import dashboard, market_reports, posts, requests, trades
from tickpulse.operators import trends as trend_ops
from tickpulse.operators.replay import replay
from tickpulse.operators.audit import grain_totals
from tickpulse.plans import inputs
from tickpulse.plans.refresh import refresh_tables
from tickpulse.schemas import FEED_MESSAGE, RECENT_POST, TOPIC_RECORD
from tickpulse.session import fresh_folder, use_utc
from tickpulse.sources import archive, tables
from tickpulse.sources.store import KeyedTable, create_tables
from tickpulse.sources.topic import Topic, last_offsets, read_back, read_stream
from tickpulse.streaming.dashboard_refresh import refresh_dashboard, stored_rows
from tickpulse.streaming.feed_candles import feed_candle_output, start_feed_candles
from tickpulse.streaming.feed_ingest import start_feed_ingest
from tickpulse.streaming.trade_archive import start_trade_archive
from tickpulse.streaming.trend_history import start_history_job

# Default arguments of the dashboard views.
WATCH_SET_SIZE = 5
TOP_LIMIT = 10
TRENDING_START = "2024-12-01T00:00:00.000Z"
TRENDING_END = "2025-01-01T00:00:00.000Z"


# ---- wire records and scalar functions -------------------------------------

def trade_wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades from the trade topic; malformed records dropped."""
    return inputs.decoded_trades(spark, data_dir)


def trade_wire_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trades written back as their comma-joined UTF-8 wire line."""
    return trades.encode_trades(inputs.decoded_trades(spark, data_dir))


def trade_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade records that do not decode, with their raw bytes."""
    return trades.quarantine_trades(tables.trade_records(spark, data_dir))


def trade_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trade record value: copies and first arrival."""
    return trades.replayed_values(tables.trade_records(spark, data_dir))


def epoch_ms_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC timestamp of each decoded trade's epoch milliseconds."""
    t = inputs.decoded_trades(spark, data_dir)
    return trades.with_trade_time(t).select("partition", "offset", "trade_time")


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start of the minute, hour, day, week, month and year of each trade."""
    t = trades.with_trade_time(inputs.decoded_trades(spark, data_dir))
    return (t.where(F.col("trade_time").isNotNull())
            .select("partition", "offset",
                    F.inline(grain_buckets(F.col("trade_time")))))


def archive_path_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive folder (unpadded year/month/day) of each trade's UTC date."""
    t = trades.with_trade_time(inputs.decoded_trades(spark, data_dir))
    tt = F.col("trade_time")
    return (t.where(tt.isNotNull())
            .select("partition", "offset", F.year(tt).alias("year"),
                    F.month(tt).alias("month"), F.dayofmonth(tt).alias("day"),
                    archive_folder(tt).alias("folder")))


def straggler_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade date, trades that reached the topic on a later date."""
    t = inputs.decoded_trades(spark, data_dir, keep=("timestamp",))
    return trades.straggler_days(t)


def post_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post record bytes as text (invalid UTF-8 replaced) with the post time."""
    use_utc(spark)
    return posts.envelope(tables.post_records(spark, data_dir))


def post_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed posts split into symbol and content."""
    return inputs.parsed_posts(spark, data_dir)


def post_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post records that do not parse, with their raw bytes."""
    return posts.quarantine_posts(tables.post_records(spark, data_dir))


def post_symbol_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw symbol text of each post, before the first quoted comma."""
    return post_envelope(spark, data_dir).transform(posts.raw_parts) \
        .select("partition", "offset", "symbol_raw")


def post_content_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw content of each post by the fixed offset after the symbol."""
    return post_envelope(spark, data_dir).transform(posts.raw_parts) \
        .select("partition", "offset", "content_raw")


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score (+1, -1, 0) of every parsed post."""
    p = inputs.parsed_posts(spark, data_dir)
    return p.select("partition", "offset",
                    lexicon_score(F.col("content")).alias("score"))


def iso_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range arguments of logged requests parsed to UTC instants."""
    return requests.parsed_ranges(tables.api_requests(spark, data_dir))


def request_argument_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint of every logged request and whether its arguments are valid."""
    return requests.classify_requests(tables.api_requests(spark, data_dir))


# ---- feed and watchlist ----------------------------------------------------


def symbol_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered symbol list without blank lines."""
    return inputs.symbols(spark, data_dir)


def watchlist_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trades of listed symbols only."""
    return trades.on_watchlist(inputs.decoded_trades(spark, data_dir), inputs.symbols(spark, data_dir))


# ---- topic sources ---------------------------------------------------------

def _copy_topic(spark: SparkSession, data_dir: str, name: str,
                starting: str = "earliest") -> DataFrame:
    """Stream a topic from ``starting`` into a Parquet sink, then read it."""
    use_utc(spark)
    work = fresh_folder(spark, f"{name}_source")
    topic = Topic("files", tables.table_path(data_dir, name) + "*", name=name)
    positions = last_offsets(spark, topic) if starting == "latest" else None
    stream = read_stream(spark, topic, starting=starting, positions=positions)
    query = (stream.writeStream.format("parquet")
             .option("path", f"{work}/out")
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{work}/out").select(*TOPIC_RECORD.fieldNames())


def trade_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trade topic read as a stream from the earliest offset."""
    return _copy_topic(spark, data_dir, "trade_records")


def post_topic_source(spark: SparkSession, data_dir: str, starting: str = "earliest") -> DataFrame:
    """The post topic read as a stream from a chosen starting position."""
    return _copy_topic(spark, data_dir, "post_records", starting)


# ---- candles ---------------------------------------------------------------

def ohlcv_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low, close and volume per symbol."""
    return candle_ops.public(inputs.candles(spark, data_dir, ("day",)))


def ohlcv_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles at all six grains, stacked."""
    return candle_ops.public(inputs.candles(spark, data_dir))


def stream_feed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade path as a stream that remembers the trades it has counted, up to the stored candles."""
    use_utc(spark)
    root = fresh_folder(spark, "stream_feed_candles")
    messages = tables.stream_table(spark, data_dir, "feed_messages", FEED_MESSAGE)
    start_feed_candles(messages, inputs.symbols(spark, data_dir), root).awaitTermination()
    return candle_ops.public(feed_candle_output(spark, root).read())


def price_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart price range per candle series: twice its lowest low and highest high."""
    return candle_ops.price_domain(inputs.candles(spark, data_dir))


def candle_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body and wick values of every hourly candle."""
    return dashboard.hourly_geometry(inputs.candles(spark, data_dir, ("hour",)))


def trade_archive_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trades written as headed CSV in trade-date folders, read back."""
    root = fresh_folder(spark, "trade_archive") + "/archive"
    t = inputs.decoded_trades(spark, data_dir, keep=("timestamp",))
    archive.write_archive(archive.archive_rows(t), root)
    return archive.scan_archive(spark, root).drop("stamp")


def stream_trade_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resumable stream copy of the trade topic into the CSV archive, read back."""
    use_utc(spark)
    work = fresh_folder(spark, "stream_trade_archive")
    records = tables.stream_table(spark, data_dir, "trade_records", TOPIC_RECORD)
    query = start_trade_archive(records, f"{work}/archive", f"{work}/checkpoint")
    query.awaitTermination()
    return archive.scan_archive(spark, f"{work}/archive").drop("stamp")


# ---- trends and posts ------------------------------------------------------

def mention_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mention count and net sentiment per symbol."""
    return inputs.trends(spark, data_dir, ("day",))


def mention_sentiment_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention counts and sentiment at all six grains, stacked."""
    return inputs.trends(spark, data_dir)


def trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trends at six grains rebuilt in batch from the recent-post table."""
    return trend_ops.trends(inputs.recent_posts(spark, data_dir))


def stream_trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend history kept in step with the recent-post table while the post topic streams in."""
    use_utc(spark)
    root = fresh_folder(spark, "stream_trend_history")
    start_history_job(tables.stream_table(spark, data_dir, "post_records", TOPIC_RECORD), root).awaitTermination()
    return create_tables(spark, root)["trend_history"].read()


# ---- reports -----------------------------------------------------------------

def daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, the ten symbols whose price moved most since their previous close."""
    return market_reports.daily_movers(inputs.candles(spark, data_dir, ("day",)), inputs.trends(spark, data_dir, ("day",)))


def mention_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a symbol was mentioned far more than usual, with sentiment and price change."""
    return market_reports.mention_surges(inputs.trends(spark, data_dir, ("day",)), inputs.candles(spark, data_dir, ("day",)))


def post_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether prices rise or fall in the hour, day and week after positive, negative and neutral posts."""
    return market_reports.post_price_reaction(
        inputs.recent_posts(spark, data_dir), trades.with_trade_time(inputs.decoded_trades(spark, data_dir, keep=())))


def symbol_talking_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set a symbol's posts apart from posts about other symbols."""
    return market_reports.symbol_talking_points(inputs.recent_posts(spark, data_dir))


# ---- dashboard -------------------------------------------------------------

def _minutes_between(spark: SparkSession, data_dir: str, start, end=None) -> DataFrame:
    """Minute trends of the posts from ``start`` to the end of the minute of ``end``.

    The time filter reaches the Parquet scan, so older posts are not read.
    """
    first = start.replace(second=0, microsecond=0)
    wanted = F.col("recorded_time") >= F.lit(first)
    if end is not None:
        wanted &= F.col("recorded_time") < F.lit(end + dt.timedelta(minutes=1))
    return trend_ops.trends(inputs.parsed_posts(spark, data_dir).where(wanted), ("minute",))


def _trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute trends from half an hour before the newest post on."""
    use_utc(spark)
    as_of = posts.newest_posts_from(tables.post_records(spark, data_dir), 1).agg(F.max("recorded_time")).first()[0]
    as_of = as_of or dt.datetime(1970, 1, 1)
    return dashboard.trailing_window(
        _minutes_between(spark, data_dir, as_of - dashboard.DEFAULT_LOOKBACK), as_of)


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most mentioned symbols of the last 30 minutes, with sentiment colour."""
    totals = dashboard.symbol_totals(_trailing_window(spark, data_dir))
    return dashboard.with_color(dashboard.top_symbols(totals, TOP_LIMIT))


def trending_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """All symbols ranked by mentions in the default closed time range."""
    minute = _minutes_between(spark, data_dir, *check_range(TRENDING_START, TRENDING_END))
    return dashboard.trending_symbols(minute, TRENDING_START, TRENDING_END)


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed posts that reached their topic partition after a record with a
    later time: the posts whose old buckets a stream must still update."""
    use_utc(spark)
    return posts.late_posts(tables.post_records(spark, data_dir))


def symbol_sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mentions and sentiment of the first listed symbol."""
    symbol = inputs.default_symbol(spark, data_dir)
    posts_of = inputs.parsed_posts(spark, data_dir).where(
        F.col("symbol") == dashboard.check_symbol(symbol))
    return dashboard.sentiment_series(trend_ops.trends(posts_of, ("day",)), symbol, "day")


def _one_symbol(spark, data_dir, grain):
    symbol = dashboard.check_symbol(inputs.default_symbol(spark, data_dir))
    # Records whose text cannot hold the symbol are skipped before decoding;
    # the exact symbol test follows the decode.
    raw = tables.trade_records(spark, data_dir).where(
        F.upper(F.col("value").cast("string")).contains(symbol))
    t = trades.decode_trades(raw, keep=()).where(F.col("symbol") == symbol)
    p = inputs.parsed_posts(spark, data_dir).where(F.col("symbol") == symbol)
    return symbol, candle_ops.candles(t, (grain,)), trend_ops.trends(p, (grain,))


def price_vs_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles of the first listed symbol beside its mention counts."""
    symbol, c, t = _one_symbol(spark, data_dir, "hour")
    return dashboard.price_vs_mentions(c, t, symbol, "hour")


def candle_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart-ready daily series of the first listed symbol."""
    symbol, c, t = _one_symbol(spark, data_dir, "day")
    return dashboard.chart_series(c, t, symbol, "day")


def candle_mention_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle with the mention count of its bucket (zero if none)."""
    return dashboard.mention_counts(candle_ops.public(inputs.candles(spark, data_dir)),
                                    inputs.trends(spark, data_dir))


def mention_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly mentions go with volume, and sentiment with price moves, per symbol and grain."""
    return dashboard.mention_price_correlation(inputs.candles(spark, data_dir), inputs.trends(spark, data_dir))


def _post_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.post_totals(inputs.parsed_posts(spark, data_dir))


def symbol_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and net sentiment per symbol over all posts."""
    return _post_totals(spark, data_dir)


def top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most mentioned symbols."""
    return dashboard.top_symbols(_post_totals(spark, data_dir), TOP_LIMIT)


def rank_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol with its rank by mentions."""
    return dashboard.rank_symbols(_post_totals(spark, data_dir))


def sentiment_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour of every daily sentiment total."""
    return dashboard.daily_colors(inputs.trends(spark, data_dir, ("day",)))


def approx_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten most mentioned symbols from a mergeable sketch."""
    return dashboard.approx_top_symbols(inputs.parsed_posts(spark, data_dir), TOP_LIMIT)


def rollup_grain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: per symbol and grain, total volume, mentions and sentiment."""
    return grain_totals(inputs.candles(spark, data_dir), inputs.trends(spark, data_dir))


def dashboard_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of every valid logged dashboard request, from freshly stored tables."""
    stored = refresh_tables(spark, data_dir, fresh_folder(spark, "dashboard"))
    return replay(tables.api_requests(spark, data_dir), candle_ops.public(stored["candles"].read()),
                  stored["trends"].read(), stored["recent_posts"].read())


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled job: update every stored dashboard table from both topics and report what is stored."""
    use_utc(spark)
    streams = [tables.stream_table(spark, data_dir, name, TOPIC_RECORD) for name in ("trade_records", "post_records")]
    return stored_rows(spark, refresh_dashboard(*streams, fresh_folder(spark, "dashboard_refresh")))


def trailing_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute trend rows of the overview window: buckets starting at or after
    30 minutes before the newest post."""
    return _trailing_window(spark, data_dir)


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute trend rows whose bucket starts inside the default closed range."""
    lo, hi = check_range(TRENDING_START, TRENDING_END)
    return dashboard.time_range(_minutes_between(spark, data_dir, lo, hi), lo, hi)


def symbol_grain_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day trend rows of the first listed symbol."""
    symbol = inputs.default_symbol(spark, data_dir)
    return dashboard.symbol_grain(inputs.trends(spark, data_dir, ("day",)), symbol, "day")


def rollup_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trends written to the keyed trend table and scanned back."""
    tables_ = create_tables(spark, fresh_folder(spark, "tables"))
    tables_["trends"].replace(inputs.trends(spark, data_dir))
    return tables_["trends"].read()

