"""Mix sources to target weights by weighted fair queueing.

Documents are shuffled within their source.  Each gets a virtual finish time:
the words its source has sent up to its end, divided by the source's target.
Taking documents of all sources by virtual time keeps every source at its
share, and the mix ends where the total budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickpulse.llm.texts import table, word_count

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
REPEATS = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   budget: float = BUDGET, repeats: int = REPEATS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in name order (null last) take the weights in turn and share
    ``budget`` times all words.  A target stops at ``repeats`` times its source;
    what that frees goes to the others by weight.  Both windows run over one
    row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    weighted = (totals
                .withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
                .withColumn("most", F.col("source_size") * repeats))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    # Sources fill up in order of most/weight; the level is what a unit of weight gets once they have.
    filled = F.coalesce(F.sum("most").over(filling), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0))
    level = (F.sum("source_size").over(everything) * budget - filled) / open_weight
    return (weighted.withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
                    .alias("target")))


def fair_queue(rows: DataFrame, plan: DataFrame, blocks: int) -> DataFrame:
    """Rows with ``source_size``, ``target`` and ``sent``: the words their source has sent up to their end.

    The shuffled order is by a hash of the id, cut into blocks so that a source
    holding most rows is still summed by many tasks.
    """
    order = F.xxhash64(F.lit("mix"), "doc_id")
    blocked = rows.withColumn("order", order).withColumn("block", F.pmod("order", F.lit(blocks)))
    inside = Window.partitionBy("source", "block").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    queued = blocked.withColumn("inside", F.sum("size").over(inside)).alias("q")
    match = F.col("q.source").eqNullSafe(F.col("p.source")) & (F.col("q.block") == F.col("p.block"))
    return queued.join(plan.alias("p"), match).select(
        "q.*", "p.source_size", "p.target", (F.col("p.before") + F.col("q.inside")).alias("sent")
    ).drop("order", "block", "inside")


def queue_plan(sizes: DataFrame, blocks: int, **shares) -> DataFrame:
    """For each source and block: the words sent by earlier blocks, with the source's target."""
    order = F.xxhash64(F.lit("mix"), "doc_id")
    sums = (sizes.groupBy("source", F.pmod(order, F.lit(blocks)).alias("block"))
            .agg(F.sum("size").alias("words")))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("source", "block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")).alias("b")
    targets = source_targets(sizes, **shares).alias("t")
    return before.join(targets, F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        "b.*", "t.source_size", "t.target")


def virtual_times(repeats: int) -> Column:
    """Virtual time at the middle of each copy of a document, earliest first.

    A copy belongs to the mix if more than half of it fits the budget.
    """
    return F.transform(
        F.sequence(F.lit(0), F.lit(repeats - 1)),
        lambda copy: (copy * F.col("source_size") + F.col("sent") - F.col("size") / 2) / F.col("target"))


def cut_time(queued: DataFrame, budget: float, steps: int, repeats: int) -> float:
    """Virtual time at which all sources together have used up the budget.

    Copies are range-partitioned by virtual time into even steps; only the step
    in which the budget runs out is sorted.
    """
    copies = queued.where("size > 0").select("size", F.explode(virtual_times(repeats)).alias("time"))
    step = F.least(F.floor(F.col("time") * steps), F.lit(4 * steps))
    running = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    reached = (copies.groupBy(step.alias("step")).agg(F.sum("size").alias("words"))
               .withColumn("total", F.sum("words").over(running))
               .where(F.col("total") >= budget).orderBy("step").first())
    if reached is None:
        return math.inf
    sorted_in = Window.orderBy("time", "size").rowsBetween(Window.unboundedPreceding, 0)
    last = (copies.where(step == reached["step"])
            .withColumn("total", F.sum("size").over(sorted_in) + (reached["total"] - reached["words"]))
            .where(F.col("total") - F.col("size") / 2 <= budget).agg(F.max("time")).first()[0])
    return reached["step"] / steps if last is None else last


def fair_mix(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
             repeats: int = REPEATS) -> DataFrame:
    """Rows of ``doc_id, source, size`` and any others, with their part in the mix.

    Adds ``source_size``, ``target`` and ``times``: the virtual times of the
    copies taken, an empty array for a document left out.  Equal input gives
    equal output.  A null source is a source of its own; documents without
    words are never taken.  An empty table gives an empty mix.
    """
    sizes = rows.select("doc_id", "source", "size").checkpoint()
    count, words = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    blocks = max(1, math.isqrt(count))
    plan = queue_plan(sizes, blocks, weights=weights, budget=budget, repeats=repeats).checkpoint()
    cut = cut_time(fair_queue(sizes, plan, blocks), budget * words, blocks, repeats)
    return fair_queue(rows, plan, blocks).withColumn("times", F.when(
        F.col("size") > 0, F.filter(virtual_times(repeats), lambda time: time <= cut)
    ).otherwise(F.array().cast("array<double>"))).drop("sent")


def mixed_documents(docs: DataFrame, **shares) -> DataFrame:
    """The documents of the mix, one row per copy taken, in order of virtual time.

    Every stretch of the order, and so every file, is itself a mix at the target
    weights.
    """
    rows = docs.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("document"))
    return (fair_mix(rows, **shares).select("document", F.explode("times").alias("time"))
            .orderBy("time").select("document.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    docs = table(spark, data_dir, "documents")
    mixed = fair_mix(docs.select("doc_id", "source", word_count().alias("size")).checkpoint())
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("times")).alias("taken"))
