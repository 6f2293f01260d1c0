import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tests.rows import ms
from tickpulse.operators.candles import LEAST_TASKS, candles, merge_candles, price_domain, public, regrain_candles
from tickpulse.schemas import GRAINS

TRADES = "trade_id long, symbol string, price double, quantity double, trade_time_ms long"


def fixture_trades(spark):
    # One symbol on Monday 2024-01-01 UTC, in arrival order.
    rows = [(3, "S", 12.0, 1.0, ms("2024-01-01T00:00:30")),
            (1, "S", 10.0, 2.0, ms("2024-01-01T00:00:00")),
            (5, "S", 11.0, 0.5, ms("2024-01-01T00:00:59.999")),
            (2, "S", 9.0, 1.0, ms("2024-01-01T00:00:00")),
            (6, "S", 20.0, 4.0, ms("2024-01-01T00:01:00"))]
    return spark.createDataFrame(rows, TRADES)


def as_dict(df):
    return {(r.frequency, r.recorded_time): (r.open, r.high, r.low, r.close, r.volume)
            for r in public(df).collect()}


def test_hand_worked_candles(spark):
    got = as_dict(candles(fixture_trades(spark)))
    start = dt.datetime(2024, 1, 1)
    # Trades tied at 00:00:00 order by price, so the open is 9.
    assert got[("minute", start)] == (9.0, 12.0, 9.0, 11.0, 4.5)
    assert got[("minute", dt.datetime(2024, 1, 1, 0, 1))] == (20.0, 20.0, 20.0, 20.0, 4.0)
    for g in GRAINS[1:]:
        assert got[(g, start)] == (9.0, 20.0, 9.0, 20.0, 8.5)
    assert len(got) == 7


def test_single_grain_equals_fanned_grain(spark):
    t = fixture_trades(spark)
    assert as_dict(candles(t, ("day",))) == {
        k: v for k, v in as_dict(candles(t)).items() if k[0] == "day"}


def random_trades(spark, n=400, seed=7):
    rnd = random.Random(seed)
    base = ms("2024-02-26T23:00:00")
    rows = [(i, rnd.choice(["A", "B", "C"]), float(rnd.randint(1, 50)),
             rnd.randint(1, 16) / 8, base + rnd.randint(0, 10) * 3_600_000 * 24
             + rnd.randint(0, 5) * 1000)
            for i in range(n)]
    return spark.createDataFrame(rows, TRADES)


def test_any_split_merged_in_any_order_equals_one_pass(spark):
    t = random_trades(spark)
    whole = as_dict(candles(t))
    for seed in (1, 2):
        parts = t.randomSplit([1.0, 2.0, 1.0], seed=seed)
        partial = [candles(p) for p in parts]
        merged = merge_candles(*(partial if seed == 1 else partial[::-1]))
        got = as_dict(merged)
        assert got.keys() == whole.keys()
        for k in whole:
            o, h, lo, c, v = got[k]
            assert (o, h, lo, c) == whole[k][:4]
            assert abs(v - whole[k][4]) < 1e-9


def test_candle_laws(spark):
    df = public(candles(random_trades(spark)))
    bad = df.where((F.col("low") > F.least("open", "close"))
                   | (F.col("high") < F.greatest("open", "close")))
    assert bad.count() == 0


def test_volume_equal_at_every_grain(spark):
    df = public(candles(random_trades(spark)))
    per = df.groupBy("symbol", "frequency").agg(F.sum("volume").alias("v"))
    spread = per.groupBy("symbol").agg((F.max("v") - F.min("v")).alias("d")).collect()
    assert all(r.d < 1e-9 for r in spread)


def test_price_domain(spark):
    dom = price_domain(candles(fixture_trades(spark), ("minute",))).first()
    assert (dom.domain_min, dom.domain_max) == (18.0, 40.0)


def test_restamped_candles_are_folded_in_a_hash_map(spark, capsys):
    minutes = candles(fixture_trades(spark), ("minute",))
    regrain_candles(minutes.checkpoint(), ("minute", "hour", "year")).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_trades_are_dealt_out_by_symbol_and_day(spark, capsys):
    candles(fixture_trades(spark), ("minute", "hour", "day")).explain()
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert [re.sub(r"#\d+", "", keys) for keys in dealt] == ["symbol, frequency, recorded_time", "symbol, _day"]


def test_candles_are_built_in_many_tasks_also_where_the_session_is_set_to_few(spark, capsys):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < LEAST_TASKS
    candles(fixture_trades(spark)).explain()
    tasks = re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", capsys.readouterr().out)
    assert tasks == [str(LEAST_TASKS)] * 2
