"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_least(links: DataFrame, keep) -> DataFrame:
    """Point each node's neighbours that meet ``keep`` at the least node around it."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def component_roots(links: DataFrame) -> DataFrame:
    """``a, b``: every linked node with the least node of its component, the least one itself left out.

    Alternates two steps until nothing moves: larger neighbours, then smaller
    ones, are linked to the least node around (large-star and small-star).  The
    number of rounds grows with the logarithm of a component's size.  Each
    round is a checkpoint, so no plan grows and a lost executor costs one round.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _toward_least(both, F.col("b") > F.col("a")).distinct()
        own = larger.groupBy("a").agg(F.min("b").alias("b"))
        links = (_toward_least(larger, F.col("b") > F.col("least")).unionAll(own).distinct().checkpoint())
