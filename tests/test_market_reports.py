import datetime as dt
import random

from tickpulse.operators.asof import price_as_of
from tickpulse.operators.market_reports import daily_movers, mention_surges, post_price_reaction, symbol_talking_points
from tickpulse.operators.trades import with_trade_time
from tickpulse.schemas import RECENT_POST, TREND

START = dt.datetime(2024, 1, 1)
CANDLE = "symbol string, recorded_time timestamp, open double, close double"


def day(number):
    return START + dt.timedelta(days=number)


def test_price_as_of_equals_a_plain_search(spark):
    chance = random.Random(5)
    trades = [(chance.choice("ab"), chance.randrange(400), float(chance.randrange(9))) for _ in range(120)]
    asked = [(number, chance.choice("abc"), chance.randrange(-50, 500)) for number in range(150)]
    found = price_as_of(spark.createDataFrame(asked, "id int, symbol string, at_ms long"),
                        spark.createDataFrame(trades, "symbol string, trade_time_ms long, price double"), block_ms=40)

    def plain(symbol, at):
        earlier = [(ms, price) for name, ms, price in trades if name == symbol and ms <= at]
        return max(earlier)[1] if earlier else None

    assert {r.id: r.price for r in found.collect()} == {number: plain(symbol, at) for number, symbol, at in asked}


def test_exactly_three_spreads_are_no_surge(spark):
    # Half of the 28 days have 2 mentions and half 4: usual 3, spread 1, so 6 is the edge.
    steady = [(symbol, "day", day(n), 2 + 2 * (n % 2), 0) for symbol in "ab" for n in range(28)]
    trends = spark.createDataFrame(steady + [("a", "day", day(28), 6, 1), ("b", "day", day(28), 7, -2),
                                             ("new", "day", day(20), 9, 0), ("new", "day", day(60), 1, 1)], TREND)
    candles = spark.createDataFrame([("b", day(28), 2.0, 3.0), ("new", day(60), 0.0, 3.0)], CANDLE)
    assert sorted(map(tuple, mention_surges(trends, candles).collect())) == [
        ("b", day(28), 7, 3.0, -2, 0.5), ("new", day(60), 1, 0.0, 1, None)]


def test_movers_look_back_to_the_last_priced_day(spark):
    candles = spark.createDataFrame(
        [("a", day(0), 1.0, 4.0), ("a", day(1), 1.0, 0.0), ("a", day(5), 1.0, 2.0), ("b", day(4), 1.0, 2.0),
         ("b", day(5), 1.0, 3.0), ("c", day(4), 1.0, 2.0), ("c", day(5), 1.0, 1.0)], CANDLE)
    trends = spark.createDataFrame([("c", "day", day(5), 4, -1)], TREND)
    assert [tuple(r) for r in daily_movers(candles, trends, 2).orderBy("rank").collect()] == [
        (day(5), 1, "a", 4.0, 2.0, -0.5, 0, 0), (day(5), 2, "b", 2.0, 3.0, 0.5, 0, 0)]


def test_posts_count_while_their_symbol_is_traded(spark):
    ms = lambda hours: int((START - dt.datetime(1970, 1, 1)).total_seconds() * 1000 + hours * 3_600_000)
    trades = with_trade_time(spark.createDataFrame(
        [("A", ms(0), 2.0), ("A", ms(1), 3.0), ("A", ms(24), 1.0), ("B", ms(5), 1.0)],
        "symbol string, trade_time_ms long, price double"))
    posts = spark.createDataFrame([("A", START, "buy"), ("A", START - dt.timedelta(hours=1), "buy too early"),
                                   ("B", START + dt.timedelta(hours=5), "flat")], RECENT_POST)
    assert sorted(map(tuple, post_price_reaction(posts, trades).collect())) == [
        ("A", "day", 1, 1, 0, 1, -0.5), ("A", "hour", 1, 1, 1, 0, 0.5)]


def test_talking_points_set_a_symbol_apart(spark):
    posts = spark.createDataFrame([("A", day(0), "Moon MOON, the"), ("A", day(1), "the café"), ("B", day(0), "the rest"),
                                   ("", day(0), "")], RECENT_POST)
    found = {(r.symbol, r.rank): (r.word, r.posts, r.share, r.other_share) for r in symbol_talking_points(posts).collect()}
    assert found == {("A", 1): ("café", 1, 0.5, 0.0), ("A", 2): ("moon", 1, 0.5, 0.0), ("A", 3): ("the", 2, 1.0, 0.5),
                     ("B", 1): ("rest", 1, 1.0, 0.0), ("B", 2): ("the", 1, 1.0, 2 / 3)}
    assert symbol_talking_points(posts.where("symbol = 'A'")).where("other_share != 0").isEmpty()
