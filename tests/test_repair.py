import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickpulse.operators.candles import candles, public
from tickpulse.operators.trades import TRADE_FIELDS, decode_trades
from tickpulse.plans.repair import corrected_candles, repair_archive
from tickpulse.schemas import ROLLUP_KEY, STORED_CANDLE
from tickpulse.sources import archive
from tickpulse.sources.store import KeyedTable
from tickpulse.stored import main
from tickpulse.streaming.candle_refresh import backfill_candles

from tests.rows import ms, records

DAY = 86_400_000
START = ms("2024-06-01T00:00:00")


@pytest.fixture
def damaged(spark, scratch):
    """Made-up trades of four days, an archive with faults and a table filled from it."""
    lines = [f"{'AB'[i % 2]},{i + 1},1,{START + DAY * (i // 4) + i}" for i in range(16)]
    lines += [lines[0], "A,7,1,900000000000000000"]  # a replayed trade and one without a calendar date
    right = decode_trades(records(spark, lines))
    stray = decode_trades(records(spark, [f"C,5,1,{START + 40 * DAY}"]))  # the topic never had it
    first = right.where("offset not in (0, 1, 17) and offset not between 12 and 15")
    root = f"{scratch}/archive"
    for stamp, rows in ((10, first), (20, right.where("offset = 5")), (30, stray)):
        archive.write_archive(archive.archive_rows(rows, F.lit(stamp)), root)
    table = KeyedTable(spark, f"{scratch}/candles", ROLLUP_KEY, STORED_CANDLE, partition_by=("frequency",))
    backfill_candles(spark, root, table, dt.date(2024, 1, 1))
    return right, root, table


def rows(df):
    return sorted(map(str, df.collect()))


def is_right(spark, right, root, table):
    assert rows(archive.scan_archive(spark, root).select(*TRADE_FIELDS)) == rows(right.select(*TRADE_FIELDS))
    assert rows(public(table.read())) == rows(public(candles(right)))


def test_repair_restores_archive_and_candles(spark, damaged):
    right, root, table = damaged
    found = {(r.symbol, r.recorded_time.day, r.frequency): r for r in repair_archive(spark, right, root, table).collect()}
    is_right(spark, right, root, table)
    counts = {key[:2]: (r.missing_lines, r.extra_lines, r.volume) for key, r in found.items() if key[2] == "day"}
    assert counts == {("A", 1): (1, 0, 3), ("B", 1): (1, 0, 2), ("B", 2): (0, 1, 2), ("A", 4): (2, 0, 2),
                      ("B", 4): (2, 0, 2), ("C", 11): (0, 1, None)}
    # The third day was sound: its first file is still the one that is read.
    stamps = archive.archive_folders(spark, root).where("day = 3").collect()
    assert [r.stamp for r in stamps] == [10]
    assert repair_archive(spark, right, root, table).count() == 0


def test_interrupted_repair_is_repeated(spark, damaged, monkeypatch):
    right, root, table = damaged
    before = rows(archive.scan_archive(spark, root))

    def lost(self):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(archive.DayMend, "publish", lost)
        with pytest.raises(RuntimeError, match="lost"):
            repair_archive(spark, right, root, table)
    assert rows(archive.scan_archive(spark, root)) == before
    assert repair_archive(spark, right, root, table).where("frequency = 'day'").count() == 6
    is_right(spark, right, root, table)


def test_backfills_and_merges_after_a_repair(spark, damaged, scratch):
    right, root, table = damaged
    repair_archive(spark, right, root, table)
    late = decode_trades(records(spark, [f"A,50,1,{START}"]))
    archive.write_archive(archive.archive_rows(late, F.lit(40)), root)
    both = right.unionByName(late)
    archive.merge_small_files(spark, root, 40)
    backfill_candles(spark, root, table, dt.date(2024, 1, 1))
    is_right(spark, both, root, table)
    fresh = KeyedTable(spark, f"{scratch}/fresh", ROLLUP_KEY, STORED_CANDLE, partition_by=("frequency",))
    backfill_candles(spark, root, fresh, dt.date(2024, 1, 1))
    is_right(spark, both, root, fresh)


def test_repair_from_the_command_line(spark, scratch, capsys):
    # Made-up trades, of which the archive lost the second.
    topic = records(spark, [f"A,1,1,{START}", f"A,2,1,{START + 1}"])
    topic.write.parquet(f"{scratch}/trade_records.parquet")
    archive.write_archive(archive.archive_rows(decode_trades(topic.where("offset = 0"))), f"{scratch}/archive")
    main(["backfill", f"{scratch}/archive", f"{scratch}/candles", "--start", "2024-01-01"])
    capsys.readouterr()
    main(["repair", scratch, f"{scratch}/archive", f"{scratch}/candles"])
    mended = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert len(mended) == 6 and {(r["missing_lines"], r["extra_lines"], r["close"]) for r in mended} == {(1, 0, 2.0)}


def test_only_trades_of_wrong_days_are_folded_again(spark, scratch):
    """Made-up trades of three weeks; the stored candles of one day are wrong."""
    trades = decode_trades(records(spark, [f"{'AB'[i % 2]},{i + 1},1,{START + DAY * i // 2}" for i in range(40)]))
    day = f"trade_time_ms >= {START + 2 * DAY} and trade_time_ms < {START + 3 * DAY}"
    stored = candles(trades.where(f"not ({day})")).unionByName(candles(trades.where(day).withColumn("price", F.lit(99.0)), ("day",)))
    got = corrected_candles(trades.where(day), stored, [20240603])
    whole = candles(trades).where("frequency in ('week', 'month', 'year')")
    assert rows(got.where("frequency in ('week', 'month', 'year')").select(*whole.columns)) == rows(whole)
    assert rows(got.where("frequency = 'hour'")) == rows(candles(trades.where(day)).where("frequency = 'hour'"))
