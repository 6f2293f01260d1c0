"""The raw input tables, one Parquet dataset each under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_records")


def post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_records")


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream source (each file read once).

    The glob also matches a table stored as a single file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name) + "*")
