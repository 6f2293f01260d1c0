import datetime as dt
import random

from pyspark.sql import functions as F

from tickpulse.operators import dashboard
from tickpulse.operators.replay import cover, replay
from tickpulse.operators.trends import trends

STEP = {"minute": dt.timedelta(minutes=1), "hour": dt.timedelta(hours=1),
        "day": dt.timedelta(days=1)}


def test_cover_tiles_the_minutes_exactly(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 2, 27, 21, 17)
    cases = [(base, base), (base, base + dt.timedelta(minutes=1))]
    for _ in range(40):
        lo = base + dt.timedelta(minutes=rnd.randint(0, 5000))
        cases.append((lo, lo + dt.timedelta(minutes=rnd.choice([1, 59, 60, 61, 1439, 1440,
                                                                 3000, 9000]))))
    df = spark.createDataFrame(cases, "lo timestamp, hi timestamp")
    rows = df.select("lo", "hi", cover(F.col("lo"), F.col("hi")).alias("c")).collect()
    for r in rows:
        minutes = []
        for piece in r.c:
            t, end = piece.recorded_time, piece.recorded_time + STEP[piece.frequency]
            assert t == bucket(t, piece.frequency)
            while t < end:
                minutes.append(t)
                t += STEP["minute"]
        want = []
        t = r.lo
        while t < r.hi:
            want.append(t)
            t += STEP["minute"]
        assert sorted(minutes) == want


def bucket(t, grain):
    if grain == "day":
        return t.replace(hour=0, minute=0)
    if grain == "hour":
        return t.replace(minute=0)
    return t


LOG = ("request_id long, received_at timestamp, route string, path_symbol string, "
       "frequency string, start_time string, end_time string, symbol_limit string, "
       "tweet_limit string")
POST = "symbol string, recorded_time timestamp, content string"
CANDLE = ("symbol string, frequency string, recorded_time timestamp, open double, "
          "high double, low double, close double, volume double")


def answers(spark, log, posts):
    """Request id to the answer rows of its question."""
    posts = spark.createDataFrame(posts, POST)
    rows = replay(spark.createDataFrame(log, LOG), spark.createDataFrame([], CANDLE),
                  trends(posts), posts).collect()
    asked = {r.request_id: r.question for r in rows if r.part == "request"}
    return {i: sorted((r for r in rows if r.question == q and r.part != "request"),
                      key=lambda r: (r.part, r.position or 0)) for i, q in asked.items()}


def overview(request_id, as_of, symbol_limit=None, tweet_limit=None):
    return (request_id, as_of, "/get_overview", None, None, None, None, symbol_limit, tweet_limit)


def test_trending_equals_direct_query(spark):
    t0 = dt.datetime(2024, 5, 30, 22, 0)
    posts = [(["A", "B", "C"][i % 3], t0 + dt.timedelta(minutes=13 * i), ["buy", "sell", "x"][i % 4 % 3])
             for i in range(900)]
    start, end = "2024-05-31T03:07:30.000Z", "2024-06-04T17:00:00.000+02:00"
    got = answers(spark, [(i, t0, "/get_trending_symbols", None, None, start, end, None, None) for i in (1, 2)], posts)
    minute = trends(spark.createDataFrame(posts, POST), ("minute",))
    want = [(i + 1, r.symbol, r.tweet_count, r.color) for i, r in
            enumerate(dashboard.trending_symbols(minute, start, end).collect())]
    assert [(r.position, r.symbol, r.tweet_count, r.color) for r in got[1]] == want
    assert got[1] == got[2]


def test_overview_posts_are_the_newest_however_old(spark):
    as_of = dt.datetime(2024, 7, 1, 12, 0, 30)
    # Made-up posts: two in the last half hour, three long before, one after the request.
    posts = [("A", as_of, "now"), ("B", as_of - dt.timedelta(minutes=3), "recent"),
             ("B", as_of - dt.timedelta(days=40), "old"), ("A", as_of - dt.timedelta(days=40), "old"),
             ("C", as_of - dt.timedelta(days=90), "oldest"), ("C", as_of + dt.timedelta(seconds=5), "later")]
    got = answers(spark, [overview(1, as_of, "1", "5"), overview(2, as_of, "", "3"), overview(3, as_of, "9" * 30, "9" * 30),
                          overview(4, dt.datetime(2020, 1, 1)), overview(5, as_of, "0", "0")], posts)
    newest = [("A", "now"), ("B", "recent"), ("A", "old"), ("B", "old"), ("C", "oldest")]
    said = {i: [(r.symbol, r.content) for r in rows if r.part == "posts"] for i, rows in got.items()}
    assert said == {1: newest, 2: newest[:3], 3: newest, 4: [], 5: []}
    ranked = {i: [r.symbol for r in rows if r.part == "symbols"] for i, rows in got.items()}
    assert ranked == {1: ["A"], 2: ["A", "B", "C"], 3: ["A", "B", "C"], 4: [], 5: []}
