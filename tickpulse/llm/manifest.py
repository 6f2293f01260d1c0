"""A Merkle manifest: one root digest for a dataset, and for every row a proof that it belongs to it.

Rows are leaves, numbered in order within their group.  Every block of a few
thousand leaves is hashed to one node in one task.  The blocks then find the
nodes above them by a butterfly exchange: in each round those that differ in one
digit of their number swap what they have reached, and every one of them hashes
the common parent for itself.  After the last round each block holds the whole
path from its node to the root, without a pass back down.
"""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.llm.texts import held_fold, table
from tickpulse.operators.ranking import running_total
from tickpulse.session import fresh_folder

FANOUT = 16
#: Levels that one task hashes at once: blocks hold up to 16 x 16 x 16 leaves.
BLOCK_LEVELS = 3


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and itself; ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(value.cast("string")).cast("string"), F.lit(":"), value.cast("string")),
                        F.lit("-")) for value in values]
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (group, id, leaf, shown) with ``tree``, the number of their group, and ``place`` and ``size`` in it.

    Leaves ascend by id, then digest.  They are sorted into ranges, so one large
    group spreads over many tasks; only one row for each range and group is
    counted beyond that.
    """
    order = [F.asc_nulls_first(name) for name in ("group", "id", "leaf")]
    placed = (leaves.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")).checkpoint())
    runs = placed.groupBy("range", "group").agg(F.min("at").alias("start"), F.count("*").alias("rows"))
    groups = running_total(runs.select("group").distinct(), "tree", F.lit(1), F.asc_nulls_first("group"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("*", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
                       F.sum("rows").over(whole).alias("size")).alias("r")
    runs = runs.join(groups.alias("g"), F.expr("r.group <=> g.group")).select("r.*", F.expr("tree - 1").alias("tree"))
    return (placed.alias("p").join(runs.alias("r"), F.expr("p.range = r.range and p.group <=> r.group"))
            .select("tree", F.expr("at - start + before").alias("place"), "size", "id", "leaf", "shown"))


def _levels(nodes: list[str], size: int, block_levels: int) -> list[list[list[str]]]:
    """The runs of each level that a block of a tree with ``size`` leaves is hashed through, and its one node."""
    levels, whole = [], size <= FANOUT ** block_levels
    while len(nodes) > 1 if whole else len(levels) < block_levels:
        levels.append([nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)])
        nodes = [digest("".join(run)) for run in levels[-1]]
    return [*levels, [nodes]]


def _block_node(leaves: pa.Table, block_levels: int) -> pa.Table:
    leaves = leaves.sort_by("place")
    tree, place, size = (leaves[name][0].as_py() for name in ("tree", "place", "size"))
    node = _levels(leaves["leaf"].to_pylist(), size, block_levels)[-1][0][0]
    width = FANOUT ** block_levels
    return pa.table({"tree": [tree], "place": [place // width], "size": [-(-size // width)], "node": [node]})


def exchanged(nodes: DataFrame) -> DataFrame:
    """``tree, place, node, path``: the root above each node of ``nodes`` (tree, place, size, node), and the way there.

    ``path`` holds, for each level, the digests before and after the one on the
    way.  A run of nodes that is not full has fewer partners than the others
    need, so its nodes stand in for the missing ones.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    nodes = nodes.select("*", F.expr("cast(array() as array<struct<before:string, after:string>>)").alias("path"))
    width = 1
    while width < largest:
        members = F.expr(f"if(place div {width} = (size - 1) div {width}, (size - 1) % {width} + 1, {width})")
        roles = F.sequence(F.col("place") % width, F.lit(width - 1).cast("long"), members.cast("long"))
        swapped = (nodes.select("*", F.explode(roles).alias("role"))
                   .groupBy("tree", "size", F.expr(f"place div {width * FANOUT}"), "role")
                   .agg(F.array_sort(F.collect_list(F.struct(F.expr(f"place div {width}").alias("digit"), "place", "node",
                                                             "path"))).alias("run")))
        parent = F.sha2(F.array_join("run.node", ""), 256)
        reached = swapped.select("tree", "size", "role", "run", parent.alias("parent"), F.posexplode("run").alias("at", "own"))
        step = F.struct(F.array_join(F.slice("run.node", F.lit(1), F.col("at")), "").alias("before"),
                        F.array_join(F.slice("run.node", F.col("at") + 2, F.lit(FANOUT)), "").alias("after"))
        done = F.col("size") <= width  # a tree with one node left has reached its root
        nodes = reached.where(F.expr(f"own.place % {width} = role")).select(
            "tree", "own.place", "size", F.when(done, F.col("own.node")).otherwise(F.col("parent")).alias("node"),
            F.when(done, F.col("own.path")).otherwise(F.concat("own.path", F.array(step))).alias("path"))
        width *= FANOUT
    return nodes.select("tree", "place", "node", "path")


def _prove(leaves: pa.Table, above: pa.Table, block_levels: int) -> pa.Table:
    """Proof of each leaf of a block, and the root that the shown leaf leads to."""
    leaves, above = leaves.sort_by("place"), above.to_pylist()[0]
    *levels, _ = _levels(leaves["leaf"].to_pylist(), leaves["size"][0].as_py(), block_levels)
    upper = [(step["before"], step["after"]) for step in above["path"]]
    proofs, roots = [], []
    for place, shown in enumerate(leaves["shown"].to_pylist()):
        way = []
        for runs in levels:
            run, at = runs[place // FANOUT], place % FANOUT
            way.append(("".join(run[:at]), "".join(run[at + 1:])))
            place //= FANOUT
        way += upper
        proofs.append(digest("".join(before + after for before, after in way)))
        for before, after in way:
            shown = digest(before + shown + after)
        roots.append(shown)
    same = {name: pa.array([above[name]] * len(proofs), pa.string()) for name in ("subroot", "root")}
    return pa.table({"id": leaves["id"], "leaf": leaves["leaf"], **same, "proof_sha256": pa.array(proofs, pa.string()),
                     "folded_root": pa.array(roots, pa.string())})


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``id, leaf, subroot, root, proof_sha256, folded_root`` for ``leaves`` (group, id, leaf, shown).

    Each group of leaves has a tree of its own, whose subroot is a leaf of the
    tree over all groups, in order, null first.  ``proof_sha256`` digests all
    siblings on the way up.  ``folded_root`` is where ``shown``, a row's digest as
    found elsewhere, leads with the siblings of the manifest: to the root only if
    it is the true leaf.
    """
    spark, width = leaves.sparkSession, FANOUT ** block_levels
    rows = numbered(leaves).withColumn("block", F.expr(f"place div {width}")).checkpoint()
    blocks = exchanged(rows.groupBy("tree", "block").applyInArrow(
        lambda block: _block_node(block, block_levels), "tree long, place long, size long, node string")).checkpoint()
    subroots = blocks.where("place = 0").select("tree", "node")
    upper = exchanged(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                      F.lit(subroots.count()).cast("long").alias("size"), "node"))
    folder = fresh_folder(spark, "manifest")  # a written table has a known size, which decides the join
    upper.select(F.col("place").alias("tree"), F.col("node").alias("root"), F.col("path").alias("upper")).write.parquet(folder)
    above = blocks.join(spark.read.parquet(folder), "tree").select(
        "tree", F.col("place").alias("block"), F.col("node").alias("subroot"), "root", F.concat("path", "upper").alias("path"))
    return (rows.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInArrow(lambda block, above: _prove(block, above, block_levels),
                          f"id {rows.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, "
                          "proof_sha256 string, folded_root string"))


def document_manifest(spark: SparkSession, data_dir: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Manifest of all documents by source, checked against a copy in which every fifth text was lower-cased.

    Rows equal in id and source are ordered by digest.  A null text stays null in
    the copy, so it and texts without capitals still verify.
    """
    docs = table(spark, data_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    own, changed = (row_digest(*(F.col(name) for name in ("doc_id", "source", "lang", "n_chars")), text)
                    for text in (F.col("text"), lowered))
    leaves = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("id"), own.alias("leaf"),
                         F.when(held_fold(5, 0), changed).alias("changed")).checkpoint()  # texts are read once
    found = manifest(leaves.select("group", "id", "leaf", F.coalesce("changed", "leaf").alias("shown")), block_levels)
    return found.withColumnRenamed("id", "doc_id").withColumn("verified", F.expr("folded_root = root"))
