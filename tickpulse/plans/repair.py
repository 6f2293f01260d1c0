"""Mend a trade archive, and the candles built from it, by the topic it was copied from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.functions.timefn import bucket_start, epoch_ms_to_time
from tickpulse.operators.candles import candles, public, regrain_candles
from tickpulse.operators.trades import TRADE_FIELDS
from tickpulse.schemas import GRAINS, ROLLUP_KEY
from tickpulse.sources.archive import DayMend, folder_number, scan_archive, with_folder_number
from tickpulse.sources.store import KeyedTable


# Grains whose buckets hold several days.
SEVERAL_DAYS = ("week", "month", "year")


def unsound_days(trades: DataFrame, archived: DataFrame) -> list[int]:
    """Numbers of the days whose archived lines are not exactly ``trades``.

    Each side is reduced to a line count and a sum of line hashes for each day
    before anything is shuffled, so a sound archive costs two scans.
    """
    line_hash = F.xxhash64(*TRADE_FIELDS).cast("decimal(20,0)")
    digest = lambda lines: lines.groupBy("day").agg(F.count("*").alias("n"), F.sum(line_hash).alias("h"))
    right, found = digest(trades).alias("r"), digest(archived).alias("f")
    same = F.col("r.n").eqNullSafe(F.col("f.n")) & F.col("r.h").eqNullSafe(F.col("f.h"))
    both = right.join(found, F.col("r.day") == F.col("f.day"), "full").where(~same)
    return [row[0] for row in both.select(F.coalesce("r.day", "f.day")).collect()]


def wrong_lines(trades: DataFrame, archived: DataFrame) -> DataFrame:
    """Lines that stand more or less often in the archive than among ``trades``, with ``missing`` and ``extra``."""
    signed = trades.select(*TRADE_FIELDS, F.lit(1).alias("n")).unionByName(
        archived.select(*TRADE_FIELDS, F.lit(-1).alias("n")))
    return (signed.groupBy(*TRADE_FIELDS).agg(F.sum("n").alias("n")).where("n <> 0")
            .select(*TRADE_FIELDS, F.greatest("n", F.lit(0)).alias("missing"), F.greatest(-F.col("n"), F.lit(0)).alias("extra")))


def _with_first_day(stored: DataFrame) -> DataFrame:
    """Stored-form candles with ``day``, the number of the day of their first trade."""
    return with_folder_number(stored.withColumn("trade_time_ms", F.col("open_ms")))


def corrected_candles(right: DataFrame, stored: DataFrame, days: list[int]) -> DataFrame:
    """Candles at all grains, of which those with trades of ``days`` are made anew.

    ``right`` are the trades of ``days`` as they should be.  Weeks, months and years
    consist of whole days, so they are folded from day candles: the new ones, and for
    all other days the ``stored`` ones.
    """
    fine = candles(right, ("minute", "hour", "day"))
    of_day = F.col("frequency") == "day"
    sound = _with_first_day(stored.where(of_day)).where(~F.col("day").isin(days))
    daily = fine.where(of_day).unionByName(sound.select(*fine.columns))
    return fine.unionByName(regrain_candles(daily, SEVERAL_DAYS))


def repair_archive(spark: SparkSession, trades: DataFrame, root: str, table: KeyedTable) -> DataFrame:
    """Give the archive under ``root`` exactly ``trades``, and ``table`` their candles.

    ``trades`` are all decoded trades of the topic, replays included.  ``table`` holds
    stored-form candles of all archived lines.  Only days with wrong lines are
    written again, and only candles of buckets with such lines are corrected.
    Returns these buckets, with the number of missing and extra lines and the
    corrected candle (null where no trade is left).

    Candles are corrected before the mended days are put in place.  A run that died
    in between leaves the archive as it was, so the next run finds the same buckets
    and writes the same candles again.  Stop the copy into the archive meanwhile:
    trades that it has not reached yet count as missing.  A candle table other than
    ``table`` keeps what it took from the wrong lines and must be built anew.
    """
    trades = with_folder_number(trades.select(*TRADE_FIELDS))
    archived = scan_archive(spark, root).withColumn("day", folder_number())
    days = unsound_days(trades, archived)
    right = trades.where(F.col("day").isin(days))
    # The archive is about to change, so what was wrong with it is kept.
    wrong = wrong_lines(right, archived.where(F.col("day").isin(days))).checkpoint()
    at = epoch_ms_to_time(F.col("trade_time_ms"))
    buckets = F.array(*(F.struct(F.lit(grain).alias("frequency"), bucket_start(at, grain).alias("recorded_time"))
                        for grain in GRAINS))
    touched = (wrong.where(at.isNotNull()).select("symbol", F.inline(buckets), "missing", "extra").groupBy(*ROLLUP_KEY)
               .agg(F.sum("missing").alias("missing_lines"), F.sum("extra").alias("extra_lines")))
    if days:
        of_wrong = lambda rows: rows.join(wrong.select("symbol").distinct(), "symbol", "left_semi")
        corrected = corrected_candles(of_wrong(right), of_wrong(table.read()), days)
        # Buckets without any trade left get null values, which remove their candle.
        mend = DayMend(spark, root, right, days)
        table.upsert(touched.select(*ROLLUP_KEY).join(corrected, list(ROLLUP_KEY), "left"),
                     files=mend.files(), remove="volume is null")
        mend.publish()
    near = _with_first_day(table.read()).where(F.col("day").isin(days) | F.col("frequency").isin(*SEVERAL_DAYS))
    return touched.join(public(near), list(ROLLUP_KEY), "left")
