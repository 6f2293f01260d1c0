"""Copy the trade topic into the CSV archive, resumably.

The file sink commits each micro-batch's files in its own log only after
they are written, and the checkpoint records topic offsets, so a restart
resumes without losing or repeating records; readers of the archive see
committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickpulse.operators.trades import decode_trades
from tickpulse.sources.archive import MAX_LINES_PER_FILE, PARTITION_COLUMNS, archive_rows


def start_trade_archive(records: DataFrame, archive_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    rows = archive_rows(decode_trades(records, keep=("timestamp",)))
    writer = (rows.writeStream.format("csv")
              .option("header", True)
              .option("maxRecordsPerFile", MAX_LINES_PER_FILE)
              .partitionBy(*PARTITION_COLUMNS)
              .option("path", archive_root)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
