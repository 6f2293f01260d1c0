import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickpulse.operators import dashboard
from tickpulse.operators.ranking import global_rank
from tickpulse.operators.requests import classify_requests

TREND = "symbol string, frequency string, recorded_time timestamp, count long, sentiment long"
CANDLE = ("symbol string, frequency string, recorded_time timestamp, open double, "
          "high double, low double, close double, volume double")


def test_top_symbols_tie_keeps_earlier_symbol(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(s, "minute", t, c, 0) for s, c in
            [("B", 5), ("A", 5), ("C", 9), ("D", 1)]]
    totals = dashboard.symbol_totals(spark.createDataFrame(rows, TREND))
    assert [r.symbol for r in dashboard.top_symbols(totals, 2).collect()] == ["C", "A"]
    ranked = dashboard.rank_symbols(totals).orderBy("rank").collect()
    assert [(r.symbol, r.rank) for r in ranked] == [("C", 1), ("A", 2), ("B", 3), ("D", 4)]


def test_global_rank_matches_sorting(spark):
    import random
    rnd = random.Random(11)
    rows = [(f"s{i:04d}", rnd.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "symbol string, tweet_count long").repartition(7)
    ranked = global_rank(df, "rank", F.desc("tweet_count"), F.asc("symbol"))
    got = sorted((r["rank"], r.symbol) for r in ranked.collect())
    want = [(i + 1, s) for i, (s, _) in
            enumerate(sorted(rows, key=lambda x: (-x[1], x[0])))]
    assert got == want


def test_overview_window_has_no_upper_bound(spark):
    as_of = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [("A", "minute", as_of - dt.timedelta(minutes=30), 2, 1),
            ("B", "minute", as_of - dt.timedelta(minutes=31), 9, 1),
            ("C", "minute", as_of + dt.timedelta(hours=1), 1, -1),
            ("D", "minute", as_of, 1, 0)]
    got = dashboard.overview(spark.createDataFrame(rows, TREND), as_of).collect()
    assert [(r.symbol, r.tweet_count, r.color) for r in got] == [
        ("A", 2, "#5CFF5C"), ("C", 1, "#FF5C5C"), ("D", 1, "#5C5CFF")]


def test_trending_range_is_inclusive(spark):
    base = dt.datetime(2024, 1, 1, 10)
    rows = [("A", "minute", base, 1, 0), ("A", "minute", base + dt.timedelta(minutes=1), 1, 0),
            ("A", "minute", base + dt.timedelta(minutes=2), 1, 0)]
    df = spark.createDataFrame(rows, TREND)
    got = dashboard.trending_symbols(df, "2024-01-01T10:00:30.000Z",
                                     "2024-01-01T10:02:00.000Z").collect()
    assert [(r.symbol, r.tweet_count) for r in got] == [("A", 2)]
    with pytest.raises(ValueError):
        dashboard.trending_symbols(df, "2024-01-02T00:00:00.0Z", "2024-01-01T00:00:00.0Z")


def test_series_arguments(spark):
    df = spark.createDataFrame([], TREND)
    with pytest.raises(ValueError):
        dashboard.sentiment_series(df, "  ", "day")
    with pytest.raises(ValueError):
        dashboard.sentiment_series(df, "A", "Hour")


def test_price_vs_mentions_left_join(spark):
    t = dt.datetime(2024, 1, 1, 5)
    c = spark.createDataFrame([("S", "hour", t, 1.0, 2.0, 0.5, 1.5, 3.0),
                               ("S", "hour", t + dt.timedelta(hours=1), 1.0, 1.0, 1.0, 1.0, 1.0)],
                              CANDLE)
    tr = spark.createDataFrame([("S", "hour", t, 4, 1),
                                ("S", "hour", t + dt.timedelta(hours=5), 7, 0)], TREND)
    got = dashboard.price_vs_mentions(c, tr, " s ", "hour").collect()
    assert [r.tweet_count for r in got] == [4, 0]


def test_request_classification(spark):
    rows = [(1, "/get_overview", None, None, None, None, "10", ""),
            (2, "/get_overview", None, None, None, None, "ten", None),
            (3, "/get_trending_symbols", None, None, "2024-01-01T00:00:00.0Z",
             "2024-01-02T00:00:00.0Z", None, None),
            (4, "/get_trending_symbols", None, None, "2024-01-02T00:00:00.0Z",
             "2024-01-01T00:00:00.0Z", None, None),
            (5, "/get_symbol_tweets/abc", "abc", "Hour", None, None, None, None),
            (6, "/get_symbol_correlation/ x", " x", "week", None, None, None, None),
            (7, "/get_symbol_correlation/", "  ", "week", None, None, None, None),
            (8, "/nope", None, None, None, None, None, None),
            (8, "/nope", None, None, None, None, None, None)]
    log = spark.createDataFrame(rows, "request_id long, route string, path_symbol string, "
                                "frequency string, start_time string, end_time string, "
                                "symbol_limit string, tweet_limit string")
    got = {r.request_id: (r.endpoint, r.valid) for r in classify_requests(log).collect()}
    assert got == {1: ("overview", True), 2: ("overview", False),
                   3: ("trending_symbols", True), 4: ("trending_symbols", False),
                   5: ("symbol_sentiment_series", False), 6: ("price_vs_mentions", True),
                   7: ("price_vs_mentions", False), 8: (None, False)}


def test_ranks_of_many_symbols_hold_after_column_pruning(spark):
    many = spark.range(1_000_000).selectExpr("concat('s', id) as symbol", "id % 977 as tweet_count", "uuid() as other")
    ranked = global_rank(many, "rank", F.desc("tweet_count"), F.asc("symbol")).select("rank", "tweet_count")
    found = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank"), F.corr("rank", "tweet_count")).first()
    assert tuple(found)[:3] == (1, 1_000_000, 1_000_000) and found[3] < -0.999
