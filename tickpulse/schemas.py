"""Shared names and schemas."""

from pyspark.sql import types as T

# Calendar grains of every rollup, finest first.
GRAINS = ("minute", "hour", "day", "week", "month", "year")

# Key of the candle and trend tables.
ROLLUP_KEY = ("symbol", "frequency", "recorded_time")

# Columns a topic record carries, as a Kafka source delivers them.
TOPIC_RECORD = T.StructType([
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

FEED_MESSAGE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Archive CSV layout: header names as written, then the typed names we use.
ARCHIVE_CSV = T.StructType([
    T.StructField("Symbol", T.StringType()),
    T.StructField("Price", T.DoubleType()),
    T.StructField("Quantity", T.DoubleType()),
    T.StructField("Trade time", T.LongType()),
])
ARCHIVE_PARTITIONS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("stamp", T.LongType()),
])

CANDLE_COLUMNS = ("symbol", "frequency", "recorded_time",
                  "open", "high", "low", "close", "volume")

# Stored candles also keep the trade time of their first and last trade so
# that partial candles can be merged exactly.
STORED_CANDLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("recorded_time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("open_ms", T.LongType()),
    T.StructField("close_ms", T.LongType()),
])

# Candles of exchange trades also keep the ids that order trades of one millisecond.
EXCHANGE_CANDLE = T.StructType([
    *STORED_CANDLE,
    T.StructField("open_trade_id", T.DecimalType(38, 0)),
    T.StructField("close_trade_id", T.DecimalType(38, 0)),
])

TREND = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("recorded_time", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("sentiment", T.LongType()),
])

RECENT_POST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("recorded_time", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

REJECTED_RECORD = T.StructType([TOPIC_RECORD[name] for name in ("partition", "offset", "value", "timestamp")])
