import datetime as dt

from pyspark.sql import functions as F

from tests.rows import records
from tickpulse.operators.posts import envelope, late_records, newest_posts_from, parse_posts
from tickpulse.operators.trends import merge_trends, touched_by, trends
from tickpulse.schemas import GRAINS


def posts_df(spark, rows):
    return spark.createDataFrame(rows, "symbol string, recorded_time timestamp, content string")


def test_trend_counts_and_sentiment(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0, 5)
    p = posts_df(spark, [("S", t0, "buy"), ("S", t0, "buy"), ("S", t0, "sell"),
                         ("S", t0 + dt.timedelta(minutes=1), "flat"), ("T", t0, "drop")])
    got = {(r.symbol, r.frequency, r.recorded_time): (r["count"], r.sentiment)
           for r in trends(p).collect()}
    assert got[("S", "minute", dt.datetime(2024, 1, 1, 10, 0))] == (3, 1)
    assert got[("S", "minute", dt.datetime(2024, 1, 1, 10, 1))] == (1, 0)
    for g in GRAINS[1:]:
        key = [k for k in got if k[0] == "S" and k[1] == g]
        assert len(key) == 1 and got[key[0]] == (4, 1)
    assert all(abs(s) <= c for c, s in got.values())


def test_merge_of_halves_equals_whole(spark):
    t0 = dt.datetime(2024, 3, 1)
    rows = [("S" if i % 3 else "T", t0 + dt.timedelta(minutes=7 * i),
             ["buy", "sell", "meh"][i % 3]) for i in range(60)]
    p = posts_df(spark, rows)
    a, b = p.randomSplit([1.0, 1.0], seed=3)
    whole = sorted(trends(p).collect())
    assert sorted(merge_trends(trends(a), trends(b)).collect()) == whole
    assert sorted(merge_trends(trends(b), trends(a)).collect()) == whole


def brute_late(rows):
    late = set()
    by_part = {}
    for part, off, ts in rows:
        by_part.setdefault(part, []).append((off, ts))
    for part, items in by_part.items():
        items.sort()
        top = None
        for off, ts in items:
            if top is not None and ts < top:
                late.add((part, off))
            top = ts if top is None else max(top, ts)
    return late


def test_late_records_match_brute_force(spark):
    import random
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows, vals = [], []
    for part in range(3):
        for off in range(200):
            jitter = rnd.choice([0, 0, 0, -3600, -86400 * 3, 5])
            rows.append((part, off, base + dt.timedelta(seconds=60 * off + jitter)))
    recs = spark.createDataFrame(
        [(bytearray(b'"s","x"'), "t", p, o, ts, 0) for p, o, ts in rows],
        "value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestamp_type int")
    for block in (7, 64, 1 << 20):
        got = {(r.partition, r.offset) for r in late_records(recs, block).collect()}
        assert got == brute_late(rows)


def test_touched_by_selects_buckets_of_given_posts(spark):
    t0 = dt.datetime(2024, 1, 1, 12)
    p = posts_df(spark, [("S", t0, "buy"), ("S", t0 + dt.timedelta(days=40), "x")])
    picked = touched_by(trends(p), p.limit(1).where(F.col("content") == "buy"))
    assert picked.count() == 6


def test_parse_on_records(spark):
    recs = records(spark, ['"sym","content"'])
    assert parse_posts(envelope(recs)).first().symbol == "SYM"


def test_newest_posts_are_found_without_older_ones(spark, scratch):
    start = dt.datetime(2023, 1, 1)
    values = [f'"s{i}","post {i}"' for i in range(300)] + ["unreadable"] * 5  # the newest five do not parse
    recs = records(spark, values, times=[start + dt.timedelta(days=i) for i in range(305)])
    for wanted in (1, 10, 100):
        found = newest_posts_from(recs, wanted)
        kept = sorted(row.offset for row in found.collect())
        assert kept == list(range(kept[0], 300)) and wanted <= len(kept) <= 2 * wanted + 5
    assert newest_posts_from(recs, 1_000).count() == 300
    assert newest_posts_from(recs.limit(0), 1).count() == 0
    recs.write.parquet(f"{scratch}/records")
    plan = newest_posts_from(spark.read.parquet(f"{scratch}/records"), 10)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(timestamp,2023-10" in plan  # older records stay unread
