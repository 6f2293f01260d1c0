"""Social-post records: decode, parse, quarantine, score, find late ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickpulse.functions.sentiment import lexicon_score
from tickpulse.functions.text import (display_symbol, post_content_raw,
                                      post_form, post_symbol_raw, utf8_text)


def envelope(records: DataFrame) -> DataFrame:
    """Record bytes as text (invalid UTF-8 replaced) and the record time."""
    return records.select("partition", "offset",
                          utf8_text(F.col("value")).alias("value"),
                          F.col("timestamp").alias("recorded_time"))


def _with_form(enveloped: DataFrame) -> DataFrame:
    ok, sym, content = post_form(F.col("value"))
    ok = F.coalesce(ok & F.col("recorded_time").isNotNull(), F.lit(False))
    return enveloped.select("*", ok.alias("_parsed"),
                            display_symbol(sym).alias("_symbol"),
                            content.alias("_content"))


def parse_posts(enveloped: DataFrame) -> DataFrame:
    """Well-formed ``"symbol","content"`` posts split into columns.

    The symbol is trimmed and upper-cased; content is kept exactly.
    """
    return (_with_form(enveloped).where("_parsed")
            .select("partition", "offset", F.col("_symbol").alias("symbol"),
                    "recorded_time", F.col("_content").alias("content")))


def newest_posts_from(records: DataFrame, wanted: int, first_reach: int = 3_600) -> DataFrame:
    """Parsed posts of a window that ends with the newest record and holds ``wanted`` different posts, if there are.

    The window reaches back ``first_reach`` seconds and doubles until it holds
    enough, so that older records are never read in full, let alone parsed.
    """
    time = F.unix_micros("timestamp")
    oldest, newest = records.agg(F.min(time), F.max(time)).first()
    reach = first_reach * 1_000_000
    while True:
        start = None if newest is None else newest - reach
        recent = parse_posts(envelope(records.where(F.col("timestamp") >= F.timestamp_micros(F.lit(start).cast("long")))))
        if start is None or start <= oldest or \
                recent.select("symbol", "recorded_time").distinct().limit(wanted).count() == wanted:
            return recent
        reach *= 2


def quarantine_posts(records: DataFrame) -> DataFrame:
    """Records that ``parse_posts`` drops, with their raw bytes."""
    enveloped = records.select(
        "*", utf8_text(F.col("value")).alias("_text"))
    ok, _, _ = post_form(F.col("_text"))
    ok = F.coalesce(ok & F.col("timestamp").isNotNull(), F.lit(False))
    return (enveloped.where(~ok)
            .select("partition", "offset", "value", "timestamp"))


def raw_parts(enveloped: DataFrame) -> DataFrame:
    """Symbol and content by the fixed offset rule, malformed rows kept."""
    v = F.col("value")
    return (enveloped.where(v.isNotNull())
            .select("partition", "offset",
                    post_symbol_raw(v).alias("symbol_raw"),
                    post_content_raw(v).alias("content_raw")))


def score_posts(posts: DataFrame) -> DataFrame:
    return posts.withColumn("score", lexicon_score(F.col("content")))


def late_records(records: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Records with an earlier-offset record of a later time in their partition.

    A running maximum of the time over each topic partition would put a
    whole partition into one task, so the prefix maximum is taken in two
    levels: per block of ``block_size`` offsets (one small row per block),
    then within each block.  No group holds more than one block.
    """
    block = F.floor(F.col("offset") / block_size).alias("block")
    keyed = records.select("partition", "offset", "timestamp", block)
    block_max = keyed.groupBy("partition", "block").agg(
        F.max("timestamp").alias("block_max"))
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier_blocks = block_max.select(
        "partition", "block",
        F.max("block_max").over(before).alias("earlier_max"))
    within = Window.partitionBy("partition", "block").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    running = keyed.withColumn("within_max", F.max("timestamp").over(within))
    joined = running.join(earlier_blocks, ["partition", "block"], "left")
    prior = F.greatest("within_max", "earlier_max")
    return (joined.where(F.col("timestamp") < prior)
            .select("partition", "offset"))


def late_posts(records: DataFrame) -> DataFrame:
    """Parsed posts whose record arrived after a later-stamped one."""
    late = late_records(records)
    return parse_posts(envelope(records)).join(late, ["partition", "offset"],
                                               "left_semi")
