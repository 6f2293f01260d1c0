"""The dashboard's request log: classify requests and check their arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpulse.functions.text import strip_space
from tickpulse.functions.timefn import iso_time
from tickpulse.schemas import GRAINS

# Routes of the four read endpoints and the query each one answers.
OVERVIEW_ROUTE = "/get_overview"
TRENDING_ROUTE = "/get_trending_symbols"
SERIES_PREFIX = "/get_symbol_tweets/"
CORRELATION_PREFIX = "/get_symbol_correlation/"


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request id; the log repeats some requests verbatim."""
    return log.dropDuplicates(["request_id"])


def parsed_ranges(log: DataFrame) -> DataFrame:
    return distinct_requests(log).select(
        "request_id",
        iso_time(F.col("start_time")).alias("start_ts"),
        iso_time(F.col("end_time")).alias("end_ts"))


def _limit_ok(c):
    return c.isNull() | (c == "") | c.rlike(r"\A[0-9]+\z")


def classified(log: DataFrame) -> DataFrame:
    """Distinct requests with their ``endpoint`` and ``valid`` flag."""
    route = F.col("route")
    endpoint = (F.when(route == OVERVIEW_ROUTE, F.lit("overview"))
                .when(route == TRENDING_ROUTE, F.lit("trending_symbols"))
                .when(route.startswith(SERIES_PREFIX),
                      F.lit("symbol_sentiment_series"))
                .when(route.startswith(CORRELATION_PREFIX),
                      F.lit("price_vs_mentions")))
    start, end = iso_time(F.col("start_time")), iso_time(F.col("end_time"))
    symbol_ok = (F.coalesce(strip_space(F.col("path_symbol")), F.lit("")) != "") \
        & F.col("frequency").isin(*GRAINS)
    valid = (F.when(endpoint == "overview",
                    _limit_ok(F.col("symbol_limit"))
                    & _limit_ok(F.col("tweet_limit")))
             .when(endpoint == "trending_symbols",
                   start.isNotNull() & end.isNotNull() & (end >= start))
             .when(endpoint.isin("symbol_sentiment_series", "price_vs_mentions"),
                   symbol_ok)
             .otherwise(F.lit(False)))
    return distinct_requests(log).select(
        "*", endpoint.alias("endpoint"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        start.alias("start_ts"), end.alias("end_ts"))


def classify_requests(log: DataFrame) -> DataFrame:
    """Endpoint of each request and whether its arguments are valid."""
    return classified(log).select("request_id", "endpoint", "valid")
