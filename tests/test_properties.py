"""Property checks: wire round trip and batch-split invariance."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import records
from tickpulse.operators.candles import candles, merge_candles, public
from tickpulse.operators.trades import decode_trades, encode_trades
from tickpulse.operators.trends import merge_trends, trends

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

symbols = st.text(alphabet="ABCXYZ", min_size=1, max_size=6)
prices = st.floats(min_value=1e-8, max_value=1e9, allow_nan=False, allow_infinity=False)
times = st.integers(min_value=1_600_000_000_000, max_value=1_600_000_000_000 + 86_400_000 * 40)


@SETTINGS
@given(st.lists(st.tuples(symbols, prices, prices, times), min_size=1, max_size=30))
def test_encode_decode_round_trip(spark, trades):
    df = spark.createDataFrame(
        [(0, i, s, p, q, t) for i, (s, p, q, t) in enumerate(trades)],
        "partition int, offset long, symbol string, price double, quantity double, "
        "trade_time_ms long")
    encoded = encode_trades(df).collect()
    back = decode_trades(records(spark, [bytes(r.value) for r in encoded]), keep=())
    assert sorted(back.collect()) == sorted(
        df.select("symbol", "price", "quantity", "trade_time_ms").collect())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(1, 40),
                          st.integers(1, 8), st.integers(0, 3000)), min_size=2, max_size=60),
       st.integers(1, 4))
def test_candles_of_any_split_merge_to_one_pass(spark, rows, parts):
    base = 1_704_067_200_000
    df = spark.createDataFrame(
        [(i, s, float(p), q / 8, base + t * 997) for i, (s, p, q, t) in enumerate(rows)],
        "trade_id long, symbol string, price double, quantity double, trade_time_ms long")
    split = [df.where(F.col("trade_id") % parts == k) for k in range(parts)]
    merged = merge_candles(*[candles(p) for p in reversed(split)])
    assert sorted(public(merged).collect()) == sorted(public(candles(df)).collect())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 100000),
                          st.sampled_from(["buy", "sell", "meh", "top war", ""])),
                min_size=1, max_size=60),
       st.integers(1, 4))
def test_trends_of_any_split_add_to_one_pass(spark, rows, parts):
    base = dt.datetime(2024, 12, 28)
    df = spark.createDataFrame(
        [(i, s, base + dt.timedelta(minutes=m), c) for i, (s, m, c) in enumerate(rows)],
        "post_id long, symbol string, recorded_time timestamp, content string")
    split = [df.where(F.col("post_id") % parts == k) for k in range(parts)]
    merged = merge_trends(*[trends(p) for p in split])
    whole = trends(df)
    assert sorted(merged.collect()) == sorted(whole.collect())
    assert whole.where(F.abs("sentiment") > F.col("count")).count() == 0
