import datetime as dt
import json

import pytest

from tests.rows import ms, records
from tickpulse.operators.trades import decode_trades
from tickpulse.sources import archive
from tickpulse.stored import main

NOON = "2024-03-15T12:00:00"


@pytest.fixture
def ask(capsys):
    def answer(*arguments):
        capsys.readouterr()
        main(list(map(str, arguments)))
        return [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    return answer


def test_questions_are_answered_from_stored_tables(spark, scratch, ask):
    times = [dt.datetime.fromisoformat(NOON) + dt.timedelta(minutes=20 * i) for i in range(4)]
    data, root = f"{scratch}/in", f"{scratch}/tables"
    trades = records(spark, [f"A,{i + 1},1,{ms(NOON) + 60_000 * i}" for i in range(3)])
    posts = records(spark, ['"a","sell"', '"b","buy"', '"a","buy"', '"a","buy more"'], times=times)
    trades.write.parquet(f"{data}/trade_records.parquet")
    posts.where("offset < 2").write.parquet(f"{data}/post_records.parquet")
    ask("refresh", data, root)
    posts.where("offset >= 2").write.mode("append").parquet(f"{data}/post_records.parquet")
    stored = {(row["table_name"], row["frequency"]): row["row_count"] for row in ask("refresh", data, root)}
    assert stored["candles", "minute"] == 3 and stored["recent_posts", "all"] == 4

    assert [(r["symbol"], r["tweet_count"]) for r in ask("overview", root)] == [("A", 2)]
    assert [r["symbol"] for r in ask("overview", root, "--at", f"{NOON}.0Z", "--limit", 1)] == ["A"]
    assert [r["content"] for r in ask("posts", root, "--limit", 2)] == ["buy more", "buy"]
    ranked = ask("trending", root, "--start", f"{NOON}.0Z", "--end", "2024-03-15T12:20:00.0Z")
    assert [(r["symbol"], r["tweet_count"]) for r in ranked] == [("A", 1), ("B", 1)]
    assert [(r["tweet_count"], r["sentiment"]) for r in ask("sentiment", root, "--symbol", " a", "--grain", "hour")] == [(2, 0), (1, 1)]  # sell and buy, then buy
    day, = ask("prices", root, "--symbol", "a")
    assert (day["open"], day["close"], day["volume"], day["tweet_count"]) == (1.0, 3.0, 3.0, 3)
    with pytest.raises(ValueError):
        main(["trending", root, "--start", "yesterday", "--end", f"{NOON}.0Z"])

    # Made-up trades of two dates; a later backfill may start earlier.
    old = records(spark, [f"A,9,5,{ms('2024-03-14T12:00:00')}", f"A,2,1,{ms(NOON)}"])
    archive.write_archive(archive.archive_rows(decode_trades(old, keep=("timestamp",))), f"{scratch}/archive")
    table = f"{scratch}/candles"
    cursor = ask("backfill", f"{scratch}/archive", table, "--start", "2024-03-15")[0]["next_cursor"]
    assert cursor > 0 and [r["close"] for r in ask("prices", root, "--symbol", "A", "--candles", table)] == [2.0]
    ask("backfill", f"{scratch}/archive", table, "--start", "2024-03-14")
    assert [r["close"] for r in ask("prices", root, "--symbol", "A", "--candles", table)] == [9.0, 2.0]
