"""Near-duplicate documents by SimHash fingerprints around anchor points.

Two 64-bit fingerprints that differ in few bits differ in at most one bit of one
part.  The words of a Hamming code are the anchors of a part: every value lies
within one bit of an anchor.  A fingerprint has its home there and visits every
anchor within two bits, so it meets the homes of all values one bit away, and
fingerprints are compared at each anchor only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.components import component_roots
from tickpulse.llm.texts import per_text, table
from tickpulse.session import fresh_folder

SHINGLE = 3
DISTANCE = 3
SEED = 42
#: Shingles counted at a time, which bounds the memory of very long texts.
PIECE = 50_000
#: Fingerprints compared with each other in one go; an anchor with more is compared in pairs of blocks.
CROWD = 20_000


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of the lower-cased word shingles, as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    total, ones = 0, np.zeros(64, np.int64)
    for at in range(0, max(1, len(words) - shingle + 1), PIECE):
        part = words[at:at + PIECE + shingle - 1]
        shingles = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), SEED) for s in shingles])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        total += len(bits)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


class Anchors:
    """Code words near a value of ``width`` bits.

    The low bits, as many as the longest Hamming code that fits, are covered by
    that code; the few others are kept as they are.
    """

    def __init__(self, width: int):
        self.width, self.checks = width, (width + 1).bit_length() - 1
        self.coded = (1 << self.checks) - 1

    def syndrome(self, values: np.ndarray) -> np.ndarray:
        """Place, from 1, of the bit that separates each value from its code word; 0 for none."""
        places = np.arange(1, self.coded + 1, dtype=np.uint64)
        found = np.zeros(len(values), np.int64)
        for check in range(self.checks):
            mask = np.bitwise_or.reduce(np.uint64(1) << (places[(places >> np.uint64(check)) & np.uint64(1) > 0] - np.uint64(1)))
            found |= (np.bitwise_count(values & mask).astype(np.int64) & 1) << check
        return found

    def _flip(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Values with the bit at each place, from 1, turned over; place 0 changes nothing."""
        return values ^ ((np.uint64(1) << places.astype(np.uint64)) >> np.uint64(1))

    def home(self, values: np.ndarray) -> np.ndarray:
        return self._flip(values, self.syndrome(values))

    def visited(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and anchors within two bits, but for the home."""
        syndrome = self.syndrome(values)
        for other in range(self.coded, self.width):  # one bit outside the code and at most one inside
            yield np.arange(len(values)), self._flip(values, syndrome) ^ np.uint64(1 << other)
        for place in range(1, self.coded + 1):  # two bits inside the code
            rows = np.flatnonzero((syndrome > 0) & (place < (place ^ syndrome)) & (place != syndrome))
            yield rows, self._flip(self._flip(values[rows], np.full(len(rows), place)), place ^ syndrome[rows])


def _spread(distance: int):
    """A function that sends fingerprints to their anchors, for Spark's ``mapInArrow``."""
    parts = distance // 2 + 1  # then one part differs in one bit at most
    edges = [64 * i // parts for i in range(parts + 1)]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for part, (low, high) in enumerate(zip(edges, edges[1:])):
                values = (prints.view(np.uint64) >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
                anchors = Anchors(high - low)
                everyone = np.arange(len(prints))
                for home, rows, at in [(True, everyone, anchors.home(values)),
                                       *((False, *visit) for visit in anchors.visited(values))]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), part, np.int32)), pa.array(at.view(np.int64)),
                         pa.array(np.full(len(rows), home)), pa.array(prints[rows])], ["part", "anchor", "home", "print"])

    return spread


def _tree(groups: np.ndarray, home: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each row, the first row of its group that it is linked to, directly or through others.

    ``groups`` is sorted.  Every home is compared with every other row of its
    group, one step apart, then two, until no group is that long.
    """
    prints = prints.view(np.uint64)  # signed numbers would count the bits of their absolute value
    root = np.arange(len(prints))
    first, step = np.arange(len(prints)), 0
    while True:
        step += 1
        first = first[first + step < len(prints)]
        first = first[groups[first] == groups[first + step]]
        if not len(first):
            return root
        other = first + step
        near = (home[first] | home[other]) & (np.bitwise_count(prints[first] ^ prints[other]) <= distance)
        a, b = first[near], other[near]
        while (open_links := root[a] != root[b]).any():
            a, b = a[open_links], b[open_links]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]


def _compare(distance: int):
    """A function that links near fingerprints at each anchor; rows arrive sorted by part, anchor and pair."""
    def links(*columns):
        *keys, home, prints = columns
        groups = np.cumsum(np.r_[False, np.any([key[1:] != key[:-1] for key in keys], axis=0)])
        root = _tree(groups, home, prints, distance)
        joined = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(prints[joined]), pa.array(prints[root[joined]])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # rows of the last group, which may go on in the next batch
        for batch in batches:
            rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            if not len(rows[0]):
                continue
            keys = rows[:3]
            start = int(np.all([key == key[-1] for key in keys], axis=0).argmax())
            goes_on = held and all(old[0] == key[-1] for old, key in zip(held[0], keys))
            if not goes_on:
                yield links(*map(np.concatenate, zip(*held, [column[:start] for column in rows])))
                held = []
            held.append([column[start:] for column in rows])
        if held:
            yield links(*map(np.concatenate, zip(*held)))

    return compare


def in_pairs(visits: DataFrame, crowd: int) -> DataFrame:
    """``visits`` with a ``pair`` number, so that no part, anchor and pair has many more than ``crowd`` rows.

    A crowded anchor's fingerprints fall into blocks of half that size.  Each
    block meets each other block in a pair of its own, so any two fingerprints
    still meet and the work of one anchor spreads over many tasks.
    """
    folder = fresh_folder(visits.sparkSession, "crowded-anchors")
    (visits.groupBy("part", "anchor").count().where(F.col("count") > crowd)
     .select("part", "anchor", F.ceil(2 * F.col("count") / crowd).cast("int").alias("blocks")).write.parquet(folder))
    crowded = visits.sparkSession.read.parquet(folder)  # a written table has a known size, which decides the join
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != block)
    pairs = F.transform(others, lambda other: F.least(block, other) * F.col("blocks").cast("long") + F.greatest(block, other))
    return (visits.join(crowded, ["part", "anchor"], "left")
            .select("part", "anchor", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("pair"),
                    "home", "print"))


def near_links(prints: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """``a, b``: links that join all distinct fingerprints (column ``print``) within ``distance`` bits.

    Within an anchor only trees of links are returned, never all pairs.
    """
    visits = prints.select("print").mapInArrow(_spread(distance), "part int, anchor long, home boolean, print long")
    group = ["part", "anchor", "pair"]
    return (in_pairs(visits, crowd).repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(_compare(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that near fingerprints lead to.  Equal
    fingerprints are one from the start, so copies cost nothing.  Null and empty
    texts have fingerprint 0 and are near each other.
    """
    simhash = per_text(lambda text: fingerprint(text, shingle), "long")
    rows = docs.select("doc_id", simhash(F.col("text")).alias("print")).checkpoint()
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = component_roots(near_links(distinct, distance)).select(F.col("a").alias("print"), F.col("b").alias("root"))
    members = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(members.join(least, "root"), "print").select("doc_id", "print", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, null ids last.

    Rows are told apart by id and text, so that copies without an id or with the
    same one have an order too.  Rows equal in both are one document.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))
    marked = (near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, distance)
              .groupBy("doc_id", "component_id").count().where("doc_id <> component_id or count > 1")
              .select(F.col("doc_id").alias("key"), F.expr("doc_id = component_id").alias("repeated")))
    folder = fresh_folder(docs.sparkSession, "near-duplicates")
    marked.write.partitionBy("repeated").parquet(folder)
    marked = docs.sparkSession.read.schema(marked.schema).parquet(folder)
    # Only repeated rows are grouped, so that most whole texts are never sorted for it.
    rows = docs.select(key.alias("key"), F.struct("*").alias("document"))
    repeated = rows.join(marked.where("repeated"), "key", "left_semi").groupBy("key").agg(F.first("document").alias("document"))
    return rows.join(marked, "key", "left_anti").unionAll(repeated).select("document.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
