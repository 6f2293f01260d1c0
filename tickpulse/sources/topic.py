"""Message topics: Kafka when available, else a topic-shaped folder.

A topic-shaped folder holds Parquet files with the columns a Kafka source
delivers (``value, topic, partition, offset, timestamp, timestamp_type``),
so the jobs read the same schema from either.  Offsets are tracked by the
streaming checkpoint in both cases.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.schemas import TOPIC_RECORD


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``kind`` is ``"kafka"`` (``location`` = bootstrap servers, ``name`` =
    topic) or ``"files"`` (``location`` = folder or glob of Parquet files).
    """
    kind: str
    location: str
    name: str = ""
    options: dict = field(default_factory=dict)


def read_stream(spark: SparkSession, topic: Topic, starting: str = "earliest",
                max_per_trigger: int | None = None,
                positions: dict[int, int] | None = None) -> DataFrame:
    """The topic as a stream of records.

    ``starting`` is ``earliest`` or ``latest``.  Kafka resolves ``latest``
    itself on the first start; a topic folder has no broker to ask, so the
    caller passes the highest offset of each partition at subscription
    (``last_offsets``, kept with the checkpoint so that restarts agree) and
    records up to it are skipped, whatever their time.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if topic.kind == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", topic.location)
                  .option("subscribe", topic.name)
                  .option("startingOffsets", starting))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        reader = reader.options(**topic.options)
        return reader.load().select(*TOPIC_RECORD.fieldNames())
    reader = spark.readStream.schema(TOPIC_RECORD).options(**topic.options)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    records = reader.parquet(topic.location)
    if starting == "latest":
        if positions is None:
            raise ValueError("a topic folder read from 'latest' needs positions")
        known = F.lit(False)
        for partition, offset in positions.items():
            known |= (F.col("partition") == partition) & (F.col("offset") <= offset)
        records = records.where(~known)
    return records


def last_offsets(spark: SparkSession, topic: Topic) -> dict[int, int]:
    """The highest offset of each partition of a topic folder."""
    records = spark.read.schema(TOPIC_RECORD).parquet(topic.location)
    return dict(records.groupBy("partition").agg(F.max("offset")).collect())


def write_records(records: DataFrame, topic: Topic, checkpoint: str, available_now: bool = True):
    """Publish ``records`` (``key``, ``value`` and optional extra columns)
    to ``topic`` as a stream; with ``available_now``, stop once caught up.

    Records are written without a key when ``key`` is null.  Extra columns
    are kept in a topic folder and dropped for Kafka.
    """
    if topic.kind == "kafka":
        writer = (records.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", topic.location)
                  .option("topic", topic.name))
    else:
        writer = (records.withColumn("topic", F.lit(topic.name))
                  .writeStream.format("parquet")
                  .option("path", topic.location))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_back(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything published to a topic, read as one batch."""
    if topic.kind == "kafka":
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", topic.location)
                .option("subscribe", topic.name)
                .option("startingOffsets", "earliest").load())
    return spark.read.parquet(topic.location)
