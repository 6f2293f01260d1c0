import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import ms, records
from tickpulse.operators.candles import candles, public
from tickpulse.operators.posts import envelope
from tickpulse.operators.trades import decode_trades
from tickpulse.operators.trends import merge_trends, trends
from tickpulse.schemas import ROLLUP_KEY, STORED_CANDLE, TOPIC_RECORD, TREND
from tickpulse.sources import archive, store
from tickpulse.sources.store import KeyedTable
from tickpulse.streaming.candle_refresh import backfill_candles, read_candles, start_candle_refresh
from tickpulse.streaming.trade_archive import start_trade_archive


def post_values(n):
    words = ["buy", "sell", "flat", "top", "war"]
    return [f'"s{i % 4}","{words[i % 5]} {i}"' for i in range(n)]


def test_keyed_table_upsert_replaces_and_is_idempotent(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    table = KeyedTable(spark, f"{scratch}/t", ROLLUP_KEY, TREND, partition_by=("frequency",))
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([("A", "day", t, 1, 1), ("B", "day", t, 2, 0)], TREND))
    new = spark.createDataFrame([("A", "day", t, 5, -1), ("C", "hour", t, 1, 1)], TREND)
    table.upsert(new)
    first = sorted(table.read().collect())
    table.upsert(new)
    assert sorted(table.read().collect()) == first
    assert {(r.symbol, r["count"]) for r in first} == {("A", 5), ("B", 2), ("C", 1)}


def land(df, folder):
    df.write.mode("append").parquet(folder)


def test_archive_round_trip_and_incremental_candles(spark, scratch):
    values, times = [], []
    for i in range(120):
        day = i % 5
        values.append(f"S{i % 3},{10 + i % 7}.5,0.{i % 9 + 1},{ms(f'2024-03-1{day}T0{i % 10}:00:00') + i}")
        times.append(dt.datetime(2024, 3, 10 + day, 12) + dt.timedelta(days=(i % 11 == 0)))
    recs = records(spark, values, times=times)
    topic = f"{scratch}/topic"
    land(recs.where(F.col("offset") < 60), topic)
    stream = spark.readStream.schema(TOPIC_RECORD).parquet(topic)
    start_trade_archive(stream, f"{scratch}/archive", f"{scratch}/ack").awaitTermination()
    start_candle_refresh(spark, f"{scratch}/archive", f"{scratch}/candles").awaitTermination()
    land(recs.where(F.col("offset") >= 60), topic)
    start_trade_archive(stream, f"{scratch}/archive", f"{scratch}/ack").awaitTermination()
    start_candle_refresh(spark, f"{scratch}/archive", f"{scratch}/candles").awaitTermination()
    decoded = decode_trades(recs, keep=())
    lines = archive.scan_archive(spark, f"{scratch}/archive")
    assert sorted(lines.select("symbol", "price", "quantity", "trade_time_ms").collect()) == \
        sorted(decoded.collect())
    got = sorted(public(read_candles(spark, f"{scratch}/candles"))
                 .withColumn("volume", F.round("volume", 9)).collect())
    want = sorted(public(candles(decoded)).withColumn("volume", F.round("volume", 9)).collect())
    assert got == want
    day = archive.day_lines(lines, dt.date(2024, 3, 12))
    want = decoded.where((F.col("trade_time_ms") >= ms("2024-03-12T00:00:00"))
                         & (F.col("trade_time_ms") < ms("2024-03-13T00:00:00")))
    assert sorted(day.select(*decoded.columns).collect()) == sorted(want.collect())


def test_day_scan_prunes_folders(spark, scratch, capsys):
    recs = records(spark, ["A,1,1,1710460800000", "A,2,1,1710547200000"])
    archive.write_archive(archive.archive_rows(decode_trades(recs, keep=("timestamp",))),
                          f"{scratch}/a")
    day = archive.day_lines(archive.scan_archive(spark, f"{scratch}/a"), dt.date(2024, 3, 15))
    day.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan
    assert [r.price for r in day.collect()] == [1.0]


def test_feed_ingest_counts_dropped_messages(spark, scratch):
    from tickpulse.sources.topic import Topic, read_back
    from tickpulse.streaming.feed_ingest import start_feed_ingest
    # Made-up feed messages: valid trades, a missing price, a control reply.
    keys = ',"e":"trade","E":1,"t":1,"b":1,"a":1,"m":true,"M":true'
    payloads = ['{"s":"aaa","p":"1.5","q":"2","T":10' + keys + '}',
                '{"s":"bbb","p":"1.5","q":"2","T":11' + keys + '}',
                '{"s":"aaa","P":"1.5","q":"2","T":12' + keys + '}',
                '{"result":null,"id":1}']
    feed = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)],
                                 "msg_id long, received_at timestamp, payload string")
    feed.write.parquet(f"{scratch}/feed")
    stream = spark.readStream.schema(feed.schema).parquet(f"{scratch}/feed")
    watch = spark.createDataFrame([("AAA",)], "symbol string")
    topic = Topic("files", f"{scratch}/topic", name="trades")
    query = start_feed_ingest(stream, watch, topic, f"{scratch}/ck")
    query.awaitTermination()
    out = read_back(spark, topic).collect()
    assert [(r.msg_id, bytes(r.value), r.key) for r in out] == [(0, b"AAA,1.5,2,10", None)]
    metrics = [p["observedMetrics"]["feed_ingest"] for p in query.recentProgress
               if p.get("observedMetrics")]
    assert metrics and metrics[0]["dropped_incomplete"] == 1


def test_dashboard_reads_stored_tables(spark, data_root, scratch, capsys):
    from tickpulse.operators import dashboard
    from tickpulse.operators.candles import public
    from tickpulse.plans import queries
    from tickpulse.plans.refresh import refresh_tables
    data_dir = f"{data_root}/sf0.001"
    stored = refresh_tables(spark, data_dir, f"{scratch}/tables")
    symbol = queries.inputs.default_symbol(spark, data_dir)
    got = dashboard.price_vs_mentions(public(stored["candles"].read()),
                                      stored["trends"].read(), symbol, "hour")
    assert got.collect() == queries.price_vs_mentions(spark, data_dir).collect()
    got.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(frequency" in plan


def test_cursor_reads_only_later_stamps(spark):
    lines = spark.createDataFrame([("A", 1.0, 1.0, 1, s) for s in (99, 100, 101)],
                                  "symbol string, price double, quantity double, "
                                  "trade_time_ms long, stamp long")
    after = archive.lines_after(lines, 100)
    assert [r.stamp for r in after.collect()] == [101]
    assert archive.next_cursor(after, 100) == 101
    assert archive.next_cursor(archive.lines_after(lines, 101), 101) == 101
    assert archive.lines_after(lines, None).count() == 3


def test_archive_keeps_undatable_trades_and_line_breaks(spark, scratch):
    # Made-up records: a line break inside a symbol and a time beyond the calendar.
    recs = records(spark, ["A\nB,1,2,1710460800000", "C,3,4,900000000000000000", "D,5,6,1710460800000"])
    decoded = decode_trades(recs, keep=())
    archive.write_archive(archive.archive_rows(decoded), f"{scratch}/batch")
    land(recs, f"{scratch}/topic")
    stream = spark.readStream.schema(TOPIC_RECORD).parquet(f"{scratch}/topic")
    start_trade_archive(stream, f"{scratch}/stream", f"{scratch}/ck").awaitTermination()
    for root in ("batch", "stream"):
        lines = archive.scan_archive(spark, f"{scratch}/{root}")
        assert sorted(lines.select(*decoded.columns).collect()) == sorted(decoded.collect())
        assert [r.year for r in lines.where("symbol = 'C'").collect()] == [None]


def test_backfills_count_every_trade_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "INPUT_LISTS", 2)
    table = KeyedTable(spark, f"{scratch}/t", ROLLUP_KEY, STORED_CANDLE, partition_by=("frequency",))
    january, june, july = (ms(f"2024-{month}-01T00:00:00") for month in ("01", "06", "07"))

    def add(stamp, time, quantity):
        rows = archive.archive_rows(decode_trades(records(spark, [f"A,1,{quantity},{time}"]), keep=()), F.lit(stamp))
        archive.write_archive(rows, f"{scratch}/a")

    def volume(start, cursor=None):
        result, after = backfill_candles(spark, f"{scratch}/a", table, start, cursor)
        return {r.frequency: r.volume for r in result.where("recorded_time < '2024-01-02'").collect()}.get("year"), after

    add(2000, june, 5)
    add(2000, january, 1)
    assert volume(dt.date(2024, 6, 1)) == (5, 2000)
    assert volume(dt.date(2024, 1, 1)) == (6, 2000)  # an earlier start adds what was left out
    add(1990, june, 10)  # stamped before files that are already in
    assert volume(dt.date(2024, 1, 1)) == (16, 1990)
    archive.merge_small_files(spark, f"{scratch}/a", 2000)
    add(2000, july, 100)  # the same second as an earlier file
    assert volume(dt.date(2024, 1, 1), cursor=2000) == (16, 2000)
    for _ in range(2):  # the second run finds nothing new
        assert volume(dt.date(2024, 1, 1))[0] == 116
    assert table.inputs().distinct().count() == table.inputs().count() == 4


def test_a_write_that_died_before_its_log_row_can_be_repeated(spark, scratch, monkeypatch):
    table = KeyedTable(spark, f"{scratch}/t", ROLLUP_KEY, TREND)
    rows = spark.createDataFrame([("A", "day", dt.datetime(2024, 1, 1), 1, 1)], TREND)
    with monkeypatch.context() as broken:
        broken.setattr(store.NewestEntry, "add", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            table.replace(rows)
    table.replace(rows)
    assert table.read().collect() == rows.collect()


def test_latest_position_reads_late_posts_appended_after_it(spark, scratch):
    from tickpulse.sources.topic import Topic, last_offsets, read_stream
    topic = Topic("files", f"{scratch}/topic")
    recs = records(spark, post_values(4), times=[dt.datetime(2024, 1, day) for day in (5, 6, 1, 7)])
    land(recs.where("offset < 2"), topic.location)
    positions = last_offsets(spark, topic)

    def copied():
        stream = read_stream(spark, topic, starting="latest", positions=positions)
        (stream.writeStream.format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start().awaitTermination())
        return sorted(r.offset for r in spark.read.schema(TOPIC_RECORD).parquet(f"{scratch}/out").collect())

    land(recs.where("offset = 2"), topic.location)
    assert copied() == [2]
    land(recs.where("offset = 3"), topic.location)
    assert copied() == [2, 3]


def test_an_upsert_rewrites_only_the_months_it_touches(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ROLLUP_KEY, TREND, partition_by=("frequency",))
    rows = [("A", grain, dt.datetime(2024, month, 1), 1, 0) for grain in ("day", "hour") for month in (1, 2, 3)]
    table.replace(spark.createDataFrame(rows, TREND))
    before = table.current()[1]
    table.upsert(spark.createDataFrame([("A", "day", dt.datetime(2024, 2, 1), 9, 0), ("B", "day", dt.datetime(2024, 2, 2), 1, 0)], TREND))
    after = table.current()[1]
    assert len(before) == len(after) == 6
    assert [path.partition("/")[2] for path in set(before) - set(after)] == ["frequency=day/month=202402"]
    assert table.read().count() == 7 and table.read().where("count = 9").count() == 1


def test_refreshes_in_turns_equal_one_refresh(spark, scratch):
    from tickpulse.streaming.dashboard_refresh import refresh_dashboard, stored_rows
    # Made-up records, some of them unreadable on purpose.
    trades = records(spark, [f"A,{i},1,{1710460800000 + 70_000 * i}" for i in range(6)] + ["A,x,1,1", None])
    posts = records(spark, post_values(6) + ["no quotes", "{}"])

    def refreshed(root, cuts):
        for low, high in zip(cuts, cuts[1:]):
            for name, rows in (("trades", trades), ("posts", posts)):
                if high > low:
                    land(rows.where(f"offset >= {low} and offset < {high}"), f"{root}/in/{name}")
            streams = [spark.readStream.schema(TOPIC_RECORD).parquet(f"{root}/in/{name}") for name in ("trades", "posts")]
            stored = refresh_dashboard(*streams, f"{root}/tables")
        return [sorted(map(str, table.read().collect())) for table in stored.values()], \
            {(r[0], r[1]): r[2] for r in stored_rows(spark, stored).collect()}

    whole, turns = refreshed(f"{scratch}/whole", (0, 8)), refreshed(f"{scratch}/turns", (0, 5, 8, 8))
    assert whole == turns
    assert whole[1]["trade_quarantine", "all"] == whole[1]["post_quarantine", "all"] == 2
    assert whole[1]["candles", "minute"] == 6 and whole[1]["candles", "year"] == 1 and len(whole[1]) == 15


def test_merged_archive_files_hold_the_same_lines(spark, scratch):
    # Made-up records; the last has no calendar date.
    recs = records(spark, [f"A,{i},1,{1710460800000 + 86_400_000 * (i % 2)}" for i in range(12)] + ["B,1,1,900000000000000000"])
    for stamp in (10, 20, 30, 40):
        rows = decode_trades(recs, keep=("offset",)).where(f"offset % 4 = {stamp // 10 - 1}")
        archive.write_archive(archive.archive_rows(rows, F.lit(stamp)), f"{scratch}/a")
    lines = lambda: archive.scan_archive(spark, f"{scratch}/a")
    plain = lambda rows: sorted(map(str, rows.drop("stamp").collect()))
    before, later = plain(lines()), {cut: plain(archive.lines_after(lines(), cut)) for cut in (30, 35, 40)}
    for upto in (20, 20, 30, 40):
        archive.merge_small_files(spark, f"{scratch}/a", upto, max_lines=5)
        assert plain(lines()) == before
        assert all(plain(archive.lines_after(lines(), cut)) == rows for cut, rows in later.items() if cut >= upto)
    files = lines().select("year", "day", "stamp").distinct().collect()
    assert len(files) == 3  # one stamp for each folder


def test_newest_entry_keeps_nested_and_missing_values(spark, scratch):
    schema = "names array<string>, runs array<struct<level: int, upto: bigint, folder: string>>, none array<string>"
    log = store.NewestEntry(spark, f"{scratch}/log", spark.createDataFrame([], schema).schema)
    log.add(1, [], [], [])
    log.add(2, ['a "quoted" name', "\u00fc\n"], [(1, 2 ** 60, "x"), (0, 3, None)], None)
    number, entry = log.read()
    assert number == 2 and entry["none"] is None
    assert entry["names"] == ['a "quoted" name', "\u00fc\n"]
    assert [tuple(run) for run in entry["runs"]] == [(1, 2 ** 60, "x"), (0, 3, None)]


def test_archive_is_listed_by_one_job(spark, scratch):
    days = ("2024-01-01", "2024-01-02", "2024-02-01", "2024-02-02")
    lines = [f"A,1.0,1.0,{ms(day)}" for day in days for _ in range(3)]
    trades = decode_trades(records(spark, lines))
    archive.write_archive(archive.archive_rows(trades, F.col("offset") % 3), f"{scratch}/a")
    threshold = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "2")  # so that three stamps are many
    spark.sparkContext.setJobGroup("listing", "")
    try:
        lines = archive.scan_archive(spark, f"{scratch}/a")
    finally:
        spark.conf.set(threshold, usual)
        spark.sparkContext.setJobGroup("", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("listing")) == 1
    assert lines.select("day", "stamp").distinct().count() == 6 and lines.count() == 12
