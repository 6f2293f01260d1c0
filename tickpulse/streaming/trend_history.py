"""Keep the trend history in step with the recent-post table.

The table holds one post per symbol and time, so a greater post takes the place
of an earlier one, whose mention and sentiment must leave their buckets.  The
history therefore folds in signed changes: posts of replaced slices count
negatively, posts of their successors positively, and whatever did not change
cancels out.  It stores the version of the post table it stands for in the same
write, so a run that died at any point is made good by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpulse.operators.posts import envelope, parse_posts
from tickpulse.operators.recent import latest_per_key
from tickpulse.operators.trends import merge_trends, regrain_trends, trends
from tickpulse.schemas import ROLLUP_KEY
from tickpulse.sources.store import KeyedTable, create_tables


def trend_changes(gone: DataFrame, come: DataFrame) -> DataFrame:
    """What to add to each trend bucket when posts ``gone`` give way to posts ``come``.

    Both are counted by minute first; buckets that stay the same are left out.
    """
    minutes = ("minute",)
    taken_out = trends(gone, minutes).select(*ROLLUP_KEY, (-F.col("count")).alias("count"),
                                             (-F.col("sentiment")).alias("sentiment"))
    changed = merge_trends(taken_out, trends(come, minutes)).where("count != 0 or sentiment != 0")
    return regrain_trends(changed).where("count != 0 or sentiment != 0")


def follow_recent_posts(recent: KeyedTable, history: KeyedTable) -> None:
    """Bring ``history`` up to the newest version of ``recent``; only buckets that changed are merged."""
    folded = history.inputs().agg(F.max(F.col("file").cast("long"))).first()[0] or 0
    version, gone, come = recent.changes_since(folded)
    if version > folded:
        history.upsert(trend_changes(gone, come), merge=merge_trends,
                       files=recent.spark.createDataFrame([(str(version),)], "file string"))


def start_history_job(records: DataFrame, root: str, checkpoint: str | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Store the posts of a stream of topic records, and their history with them.

    The tables are ``recent_posts`` and ``trend_history`` of ``create_tables``.
    """
    stored = create_tables(records.sparkSession, root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        stored["recent_posts"].upsert(latest_per_key(parse_posts(envelope(batch))), merge=latest_per_key)
        follow_recent_posts(stored["recent_posts"], stored["trend_history"])

    writer = (records.writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint or f"{root.rstrip('/')}/_history"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
