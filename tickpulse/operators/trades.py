"""Trade records on the wire: decode, encode, quarantine and replays.

A trade travels as the UTF-8 line ``SYMBOL,price,quantity,trade_time_ms``
in the ``value`` of a topic record.  Every function here is a projection or
filter (no shuffle) except ``replayed_values`` and ``straggler_days``, which
aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpulse.functions.text import TRADE_LINE, display_symbol
from tickpulse.functions.timefn import epoch_ms_to_time

TRADE_FIELDS = ("symbol", "price", "quantity", "trade_time_ms")


def _parsed(records: DataFrame) -> DataFrame:
    """Records with the decoded fields and a ``decodable`` flag.

    One anchored pattern checks the whole line (field count, number forms,
    a non-blank symbol); the line is split only for the typed fields and the
    range check of the time.
    """
    text = F.col("value").cast("string")
    fields = F.split(text, ",", -1)
    symbol = display_symbol(fields[0])
    trade_time_ms = fields[3].try_cast("long")
    decodable = (
        F.col("value").isNotNull()
        & F.is_valid_utf8(text)
        & text.rlike(TRADE_LINE)
        & trade_time_ms.isNotNull()
    )
    return records.select(
        "*",
        F.coalesce(decodable, F.lit(False)).alias("_decodable"),
        symbol.alias("symbol"),
        fields[1].try_cast("double").alias("price"),
        fields[2].try_cast("double").alias("quantity"),
        trade_time_ms.alias("trade_time_ms"),
    )


def decode_trades(records: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Typed trades from topic records; malformed records give no row.

    ``keep`` names record columns carried along (for lineage or the record
    timestamp).  Replays each give a row; nothing else is filtered.
    """
    parsed = _parsed(records)
    return parsed.where("_decodable").select(*keep, *TRADE_FIELDS)


def quarantine_trades(records: DataFrame) -> DataFrame:
    """Records that ``decode_trades`` drops, with their raw bytes."""
    return (_parsed(records).where(~F.col("_decodable"))
            .select("partition", "offset", "value", "timestamp"))


def wire_line(symbol: Column, price: Column, quantity: Column,
              trade_time_ms: Column) -> Column:
    """The UTF-8 wire line of a trade.

    Doubles are written in their shortest round-trip form, so decoding the
    line gives back the same values.
    """
    return F.encode(
        F.concat_ws(",", symbol, price.cast("string"),
                    quantity.cast("string"), trade_time_ms.cast("string")),
        "UTF-8")


def encode_trades(trades: DataFrame, keep=("partition", "offset")) -> DataFrame:
    return trades.select(*keep, wire_line(
        F.col("symbol"), F.col("price"), F.col("quantity"),
        F.col("trade_time_ms")).alias("value"))


def with_trade_time(trades: DataFrame) -> DataFrame:
    return trades.withColumn("trade_time",
                             epoch_ms_to_time(F.col("trade_time_ms")))


def replayed_values(records: DataFrame) -> DataFrame:
    """One row per distinct record value: how often and when first seen.

    Partial aggregation runs before the shuffle, so a value replayed many
    times costs one row per map task.
    """
    return (records.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("timestamp").alias("first_seen")))


def on_watchlist(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Trades whose symbol is listed; listing a symbol twice changes nothing.

    Spark checks the list's size and broadcasts it only if it is small.
    """
    listed = symbols.select("symbol").distinct()
    return trades.join(listed, "symbol", "left_semi").select(*trades.columns)


def straggler_days(trades_with_arrival: DataFrame) -> DataFrame:
    """Per UTC trade date: trades, those appended on a later date, last one.

    Input: decoded trades with the record ``timestamp``.  Dates with no late
    trade are left out.
    """
    t = with_trade_time(trades_with_arrival).where(
        F.col("trade_time").isNotNull())
    trade_date = F.to_date("trade_time")
    late = F.to_date("timestamp") > trade_date
    return (t.groupBy(trade_date.alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count_if(late).alias("late_trades"),
                 F.max(F.when(late, F.col("timestamp"))).alias("last_arrival"))
            .where(F.col("late_trades") > 0))
