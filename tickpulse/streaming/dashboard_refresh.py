"""Keep every stored table behind the dashboard up to date from both topics.

Both topics are read as streams whose checkpoints lie beside the tables, so a
run reads only what arrived since the last one, a failed run can be repeated,
and any split of the records over runs gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpulse.operators.candles import candles
from tickpulse.operators.trades import decode_trades, quarantine_trades
from tickpulse.schemas import GRAINS
from tickpulse.streaming.batches import BatchedTable, rejected_output
from tickpulse.streaming.candle_refresh import candle_output
from tickpulse.streaming.post_job import recent_output, start_post_job, trend_output

WHOLE = "all"


def dashboard_tables(spark: SparkSession, root: str) -> dict[str, BatchedTable]:
    """The stored tables under ``root``, by name."""
    return {
        "candles": candle_output(spark, f"{root}/candles"),
        "trends": trend_output(spark, root),
        "recent_posts": recent_output(spark, root),
        "trade_quarantine": rejected_output(spark, f"{root}/trade_quarantine"),
        "post_quarantine": rejected_output(spark, f"{root}/post_quarantine"),
    }


def start_trade_tables(records: DataFrame, candle_table: BatchedTable, rejected: BatchedTable,
                       checkpoint: str) -> StreamingQuery:
    """Fold trade records into the candle table and set unreadable ones aside, until caught up."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        candle_table.write(candles(decode_trades(batch, keep=())), batch_id)
        rejected.write(quarantine_trades(batch), batch_id)

    return (records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def refresh_dashboard(trade_records: DataFrame, post_records: DataFrame, root: str) -> dict[str, BatchedTable]:
    """Bring all tables up to date from the two topic streams; returns the tables."""
    root = root.rstrip("/")
    stored = dashboard_tables(trade_records.sparkSession, root)
    running = [start_trade_tables(trade_records, stored["candles"], stored["trade_quarantine"], f"{root}/_trades"),
               start_post_job(post_records, root, f"{root}/_posts", rejected=stored["post_quarantine"])]
    for query in running:
        query.awaitTermination()
    return stored


def stored_rows(spark: SparkSession, stored: dict[str, BatchedTable]) -> DataFrame:
    """Row count with first and last time of each table, by grain where it has grains.

    A table or grain without rows is listed with count 0.
    """
    listed, rows = [], None
    for name, table in stored.items():
        grained = "frequency" in table.schema.fieldNames()
        listed += [(name, grain) for grain in (GRAINS if grained else (WHOLE,))]
        part = table.read().select(F.lit(name).alias("table_name"),
                                   (F.col("frequency") if grained else F.lit(WHOLE)).alias("frequency"),
                                   F.col(table.time).alias("time"))
        rows = part if rows is None else rows.unionAll(part)
    found = rows.groupBy("table_name", "frequency").agg(
        F.count("*").alias("n"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    return (spark.createDataFrame(listed, "table_name string, frequency string")
            .join(found, ["table_name", "frequency"], "left")
            .select("table_name", "frequency", F.coalesce("n", F.lit(0)).alias("row_count"), "first_time", "last_time"))
