"""Derived inputs shared by the jobs: decoded trades, parsed posts, rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickpulse.operators import candles as candle_ops
from tickpulse.operators import trends as trend_ops
from tickpulse.operators.posts import envelope, parse_posts
from tickpulse.operators.recent import latest_per_key
from tickpulse.operators.trades import decode_trades
from tickpulse.schemas import GRAINS
from tickpulse.session import use_utc
from tickpulse.sources import tables
from tickpulse.sources.watchlist import first_symbol, symbol_list


def decoded_trades(spark: SparkSession, data_dir: str,
                   keep=("partition", "offset")) -> DataFrame:
    use_utc(spark)
    return decode_trades(tables.trade_records(spark, data_dir), keep)


def parsed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_posts(envelope(tables.post_records(spark, data_dir)))


def symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_list(tables.watchlist(spark, data_dir))


def default_symbol(spark: SparkSession, data_dir: str) -> str:
    return first_symbol(symbols(spark, data_dir))


def candles(spark: SparkSession, data_dir: str, grains=GRAINS) -> DataFrame:
    """Candles of all decoded trades, stored form (with merge keys)."""
    return candle_ops.candles(decoded_trades(spark, data_dir, keep=()),
                              grains)


def trends(spark: SparkSession, data_dir: str, grains=GRAINS) -> DataFrame:
    return trend_ops.trends(parsed_posts(spark, data_dir), grains)


def recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(parsed_posts(spark, data_dir)
                          .select("symbol", "recorded_time", "content"))
