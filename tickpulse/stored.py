"""Keep the dashboard's tables in storage and answer its questions from them.

    python -m tickpulse.stored refresh DATA_DIR ROOT
    python -m tickpulse.stored refresh BROKERS ROOT --kafka
    python -m tickpulse.stored backfill ARCHIVE TABLE --start 2024-06-01
    python -m tickpulse.stored repair DATA_DIR ARCHIVE TABLE
    python -m tickpulse.stored overview ROOT
    python -m tickpulse.stored posts ROOT --limit 20
    python -m tickpulse.stored trending ROOT --start 2024-12-01T00:00:00.0Z --end 2025-01-01T00:00:00.0Z
    python -m tickpulse.stored sentiment ROOT --symbol BTCUSDT --grain hour
    python -m tickpulse.stored prices ROOT --symbol BTCUSDT --grain day [--candles TABLE]

``refresh`` folds in what arrived since its last run; schedule it.  Answers are
printed as JSON lines, or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.timefn import parse_iso_argument
from tickpulse.operators import dashboard
from tickpulse.operators.candles import public
from tickpulse.operators.recent import newest_posts
from tickpulse.operators.trades import decode_trades
from tickpulse.plans.repair import repair_archive
from tickpulse.schemas import GRAINS, ROLLUP_KEY, STORED_CANDLE, TOPIC_RECORD
from tickpulse.session import use_utc
from tickpulse.sources import tables
from tickpulse.sources.store import KeyedTable
from tickpulse.sources.topic import Topic, read_stream
from tickpulse.streaming.candle_refresh import backfill_candles
from tickpulse.streaming.dashboard_refresh import dashboard_tables, refresh_dashboard, stored_rows


def candle_table(spark: SparkSession, path: str) -> KeyedTable:
    """The candle table that backfills fill."""
    return KeyedTable(spark, path, ROLLUP_KEY, STORED_CANDLE, partition_by=("frequency",))


def refresh(spark: SparkSession, args) -> DataFrame:
    if args.kafka:
        streams = [read_stream(spark, Topic("kafka", args.source, name=name)) for name in (args.trades, args.posts)]
    else:
        streams = [tables.stream_table(spark, args.source, name, TOPIC_RECORD) for name in ("trade_records", "post_records")]
    return stored_rows(spark, refresh_dashboard(*streams, args.root))


def backfill(spark: SparkSession, args) -> DataFrame:
    _, cursor = backfill_candles(spark, args.archive, candle_table(spark, args.table), args.start, args.cursor)
    return spark.createDataFrame([(cursor,)], "next_cursor long")


def repair(spark: SparkSession, args) -> DataFrame:
    trades = decode_trades(tables.trade_records(spark, args.source))
    return repair_archive(spark, trades, args.archive, candle_table(spark, args.table))


def overview(spark: SparkSession, args) -> DataFrame:
    trends = dashboard_tables(spark, args.root)["trends"].read()
    newest = trends.where("frequency = 'minute'").agg(F.max("recorded_time")).scalar()
    return dashboard.overview(trends, F.lit(parse_iso_argument(args.at)) if args.at else newest, symbol_limit=args.limit)


def posts(spark: SparkSession, args) -> DataFrame:
    return newest_posts(dashboard_tables(spark, args.root)["recent_posts"].read(), args.limit)


def trending(spark: SparkSession, args) -> DataFrame:
    return dashboard.trending_symbols(dashboard_tables(spark, args.root)["trends"].read(), args.start, args.end)


def sentiment(spark: SparkSession, args) -> DataFrame:
    return dashboard.sentiment_series(dashboard_tables(spark, args.root)["trends"].read(), args.symbol, args.grain)


def prices(spark: SparkSession, args) -> DataFrame:
    stored = dashboard_tables(spark, args.root)
    candles = candle_table(spark, args.candles) if args.candles else stored["candles"]
    return dashboard.price_vs_mentions(public(candles.read()), stored["trends"].read(), args.symbol, args.grain)


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickpulse.stored", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(required=True)

    def command(job, about: str, *places: str) -> argparse.ArgumentParser:
        added = commands.add_parser(job.__name__, help=about)
        for place in places:
            added.add_argument(place)
        added.add_argument("--output", help="a new folder for the result, as Parquet")
        added.set_defaults(job=job)
        return added

    updated = command(refresh, "fold new topic records into the stored tables", "source", "root")
    updated.add_argument("--kafka", action="store_true", help="source names Kafka brokers, not a data folder")
    updated.add_argument("--trades", default="trade-ticks", help="the trade topic")
    updated.add_argument("--posts", default="social-posts", help="the post topic")
    filled = command(backfill, "fold archived trades into a candle table", "archive", "table")
    filled.add_argument("--start", type=dt.date.fromisoformat, required=True, help="first trade date")
    filled.add_argument("--cursor", type=int, help="only files stamped after this second")
    command(repair, "mend an archive, and the table of all its candles, by the topic", "source", "archive", "table")
    seen = command(overview, "most mentioned symbols of the last half hour", "root")
    seen.add_argument("--at", help="the end of that half hour; usually the newest minute")
    seen.add_argument("--limit", type=int, default=10)
    command(posts, "the newest posts", "root").add_argument("--limit", type=int, default=10)
    ranged = command(trending, "all symbols by mentions in a time range", "root")
    ranged.add_argument("--start", required=True)
    ranged.add_argument("--end", required=True)
    for job, about in ((sentiment, "one symbol's mentions and sentiment"), (prices, "one symbol's candles beside its mentions")):
        series = command(job, about, "root")
        series.add_argument("--symbol", required=True)
        series.add_argument("--grain", choices=GRAINS, default="day")
    series.add_argument("--candles", help="read candles from this backfilled table")
    return parser


def main(argv=None) -> None:
    args = arguments().parse_args(argv)
    result = args.job(use_utc(SparkSession.builder.appName("tickpulse-stored").getOrCreate()), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        for row in result.toLocalIterator():
            print(json.dumps(row.asDict(), default=str, ensure_ascii=False))


if __name__ == "__main__":
    main()
