import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import records
from tickpulse.functions.chart import candle_geometry, sentiment_color
from tickpulse.functions.sentiment import lexicon_score
from tickpulse.functions.timefn import (bucket_start, check_range, epoch_ms_to_time,
                                        iso_time, parse_iso_argument)
from tickpulse.operators.posts import envelope, parse_posts, quarantine_posts, raw_parts
from tickpulse.operators.trades import decode_trades, encode_trades, quarantine_trades


def test_decode_keeps_good_lines_and_quarantines_the_rest(spark):
    # Made-up wire lines, several deliberately malformed or corrupted.
    values = [
        "BTCUSDT,100.5,0.25,1704067200000",
        " btcusdt ,1e2,+0.5,-12",
        "A,1.5,x,12",            # quantity is not a number
        "A,1.5,2",               # three fields
        "A,1.5,2,3,4",           # five fields
        "A,1.5,2,1715972069.183",  # time in seconds with a fraction
        " ,1,2,3",               # empty symbol
        None,
        b"a\xffb,1,2,3",         # invalid UTF-8
        "A,1.,2,3",              # no digits after the point
    ]
    recs = records(spark, values)
    good = decode_trades(recs).orderBy("offset").collect()
    assert [(r.offset, r.symbol, r.price, r.quantity, r.trade_time_ms) for r in good] == [
        (0, "BTCUSDT", 100.5, 0.25, 1704067200000),
        (1, "BTCUSDT", 100.0, 0.5, -12),
    ]
    bad = {r.offset for r in quarantine_trades(recs).collect()}
    assert bad == set(range(2, 10))


def test_encode_then_decode_gives_the_same_trade(spark):
    values = ["X,0.00119776,0.03015000,1737962431286", "Y,1e-7,123456789.125,0",
              "Z,-3.5,2E+3,-1"]
    recs = records(spark, values)
    decoded = decode_trades(recs)
    encoded = encode_trades(decoded).withColumnRenamed("value", "v")
    again = decode_trades(records(spark, [bytes(r.v) for r in
                                          encoded.orderBy("offset").collect()]))
    a = sorted((r.symbol, r.price, r.quantity, r.trade_time_ms) for r in decoded.collect())
    b = sorted((r.symbol, r.price, r.quantity, r.trade_time_ms) for r in again.collect())
    assert a == b


def test_envelope_replaces_invalid_bytes(spark):
    # Deliberately corrupted bytes, made up for the test.
    env = envelope(records(spark, [b"a\xffb", None])).orderBy("offset").collect()
    assert env[0].value == "a�b"
    assert env[1].value is None


def test_post_parse_rules(spark):
    # Made-up post values, including malformed ones.
    values = ['"a","x","y"', '"a",""', '"b","line\nnext"', "junk", None, '"c"',
              "'d','single'", '" e ","ok"', '"f","unterminated']
    recs = records(spark, values)
    got = {r.offset: (r.symbol, r.content) for r in
           parse_posts(envelope(recs)).collect()}
    assert got == {0: ("A", 'x","y'), 1: ("A", ""), 2: ("B", "line\nnext"),
                   7: ("E", "ok")}
    quarantined = {r.offset for r in quarantine_posts(recs).collect()}
    assert quarantined == {3, 4, 5, 6, 8}


def test_raw_symbol_and_content_by_offsets(spark):
    recs = records(spark, ['"abc","xy"', "nodelimiter", '"a","'])
    got = {r.offset: (r.symbol_raw, r.content_raw)
           for r in raw_parts(envelope(recs)).collect()}
    assert got == {0: ("abc", "xy"), 1: ("nodelimiter", ""), 2: ("a", "")}


@pytest.mark.parametrize("text,score", [
    ("time to buy", 1), ("looks bearish", -1), ("flat day", 0),
    ("sell the top", 1), ("BUY NOW", 0), ("new software release", -1),
    ("nonstop chatter", 1), ("not good", 1), ("buy buy buy", 1), ("Buy", 0), ("", 0),
])
def test_lexicon_score(spark, text, score):
    df = spark.createDataFrame([(text,)], "content string")
    assert df.select(lexicon_score(F.col("content"))).first()[0] == score


def test_week_and_year_buckets(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 23, 59, 59),), (dt.datetime(2024, 1, 8),),
         (dt.datetime(2025, 1, 1),)], "t timestamp")
    got = df.select(bucket_start(F.col("t"), "week").alias("w"),
                    bucket_start(F.col("t"), "year").alias("y")).collect()
    assert [r.w for r in got] == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8),
                                  dt.datetime(2024, 12, 30)]
    assert got[2].y == dt.datetime(2025, 1, 1)
    with pytest.raises(ValueError):
        bucket_start(F.col("t"), "fortnight")


def test_epoch_ms_range(spark):
    df = spark.createDataFrame([(1704067200123,), (-62135596800001,), (253402300800000,)],
                               "ms long")
    got = [r[0] for r in df.select(epoch_ms_to_time(F.col("ms"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 0, 0, 123000), None, None]


def test_iso_time_forms(spark):
    texts = ["2024-01-10T12:00:00.000Z", "2024-01-10T12:00:00.5+01:30",
             "2024-01-10T12:00:00.123456-0200", "2024-01-10T12:00Z",
             "2024-13-10T12:00:00.000Z", "2024-01-10 12:00:00.000Z",
             "2024-01-10T12:00:00.000", None, "", "2024-01-10T12:00:00.000Z\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_time(F.col("t"))).collect()]
    assert got[:3] == [dt.datetime(2024, 1, 10, 12), dt.datetime(2024, 1, 10, 10, 30, 0, 500000),
                       dt.datetime(2024, 1, 10, 14, 0, 0, 123456)]
    assert got[3:] == [None] * 7
    for t, want in zip(texts[:3], got[:3]):
        assert parse_iso_argument(t) == want


def test_iso_round_trip(spark):
    instant = dt.datetime(2023, 11, 1, 6, 33, 49, 26001)
    assert parse_iso_argument(instant.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")) == instant


def test_range_arguments_are_checked():
    with pytest.raises(ValueError):
        check_range("2024-01-02T00:00:00.0Z", "2024-01-01T00:00:00.0Z")
    with pytest.raises(ValueError):
        check_range(None, "2024-01-01T00:00:00.0Z")
    with pytest.raises(ValueError):
        check_range("2024-01-01T00:00Z", "2024-01-02T00:00:00.0Z")


def test_colors_and_geometry(spark):
    df = spark.createDataFrame([(3,), (0,), (-2,)], "s long")
    assert [r[0] for r in df.select(sentiment_color(F.col("s"))).collect()] == [
        "#5CFF5C", "#5C5CFF", "#FF5C5C"]
    c = spark.createDataFrame([(10.0, 12.0, 9.0, 11.0)], "o double, h double, l double, c double")
    row = c.select(*candle_geometry(F.col("o"), F.col("h"), F.col("l"), F.col("c"))).first()
    assert (row.body_top, row.body_bottom, row.wick_low, row.wick_high) == (11.0, 10.0, 1.0, 2.0)


def test_time_arguments_take_any_offset(spark):
    from tickpulse.functions.timefn import iso_time, parse_iso_argument
    texts = ["2024-01-10T12:00:00.5+18:30", "2024-01-10T12:00:00.5-1945", "2024-01-10T12:00:00.123456Z"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(iso_time(F.col("t"))).collect()]
    assert got == [parse_iso_argument(t) for t in texts]
    assert [t.isoformat() for t in got[:2]] == ["2024-01-09T17:30:00.500000", "2024-01-11T07:45:00.500000"]
