"""Fold archive files not seen before into the candle table.

The archive is read as a file stream: the checkpoint remembers every file
already folded, wherever it landed, so stragglers written into older day
folders are picked up, and each file is folded exactly once.  Each batch's
candles (with their merge order keys) are written under the batch id;
``read_candles`` merges them into one candle per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickpulse.operators.candles import candles, merge_candles
from tickpulse.schemas import GRAINS, ROLLUP_KEY, STORED_CANDLE
from tickpulse.sources.archive import lines_after, lines_since, scan_files, stream_archive, written_files
from tickpulse.sources.store import KeyedTable
from tickpulse.streaming.batches import BatchedTable


def start_candle_refresh(spark: SparkSession, archive_root: str, table_root: str,
                         checkpoint: str | None = None, grains=GRAINS,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run until the archive is caught up, then stop."""
    table_root = table_root.rstrip("/")
    lines = stream_archive(spark, archive_root, max_files_per_trigger)
    table = candle_output(spark, table_root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(candles(batch, grains), batch_id)

    return (lines.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint or f"{table_root}/_checkpoint")
            .trigger(availableNow=True).start())


def candle_output(spark: SparkSession, table_root: str) -> BatchedTable:
    return BatchedTable(spark, table_root, STORED_CANDLE, ROLLUP_KEY, merge_candles)


def read_candles(spark: SparkSession, table_root: str) -> DataFrame:
    """Stored-form candles: all runs of the table merged."""
    return candle_output(spark, table_root).read()


def backfill_candles(spark: SparkSession, archive_root: str, table: KeyedTable,
                     start: dt.date, cursor: int | None = None, grains=GRAINS):
    """Fold candles of the day folders from ``start`` on into ``table``, a table of stored-form candles.

    The table remembers the names of the files folded into it.  Each run opens
    only files that are not among them, so repeated runs, earlier start dates and
    files that appear late add every trade exactly once.  With a ``cursor``, only
    files stamped after it count.  A malformed line fails the run instead of
    skipping its day.  Returns the table's contents and the next cursor, the
    largest stamp read.
    """
    files = lines_after(lines_since(written_files(spark, archive_root), start), cursor)
    # One name for each new file; reading the archive keeps the whole file list in the same place.
    unseen = files.join(table.inputs(), "file", "left_anti").select("file", "stamp").collect()
    if not unseen:
        return table.read(), cursor
    names = [row["file"] for row in unseen]
    table.upsert(candles(scan_files(spark, archive_root, names), grains), merge=merge_candles,
                 files=spark.createDataFrame([(name,) for name in names], "file string"))
    return table.read(), max(row["stamp"] for row in unseen)
