"""Drop lines that many documents share, through a sharded minimal perfect hash.

Distinct lines are counted by hash, and those in enough documents go to shards.
Each shard is a minimal perfect hash over its lines with two arrays beside it: a
fingerprint, which tells a known line from any other, and the document that
keeps the line.  Documents probe the arrays with line hashes of a few bytes;
line texts never travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.texts import table

LEAST_CHARACTERS = 20
LEAST_DOCUMENTS = 3
#: Lines found in more than one of so many line occurrences are probed where the documents are read.
#: There can be no more of them than this, which bounds what is sent to every task.
COMMON_LINES = 50_000


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps, in a few bits a key.

    Keys fall on a bit array; those that meet no other are placed, the rest try
    again on the next, smaller array.  A key's number is the count of set bits
    before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, placed = [], 0
        while len(keys):
            words = len(keys) // 32 + 1  # two bits a key
            places = self._places(keys, len(self.levels), words)
            alone = np.bincount(places, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, placed + np.cumsum(ones) - ones))
            placed += int(ones.sum())
            keys = keys[~alone[places]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(64 * words)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not built in gets any number or -1."""
        numbers = np.full(len(keys), -1)
        waiting = np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            places = self._places(keys[waiting], level, len(bits))
            word, bit = bits[places >> 6], np.uint64(1) << (places & 63).astype(np.uint64)
            placed = (word & bit) > 0
            numbers[waiting[placed]] = (before[places >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[placed]
            waiting = waiting[~placed]
        return numbers


class LineIndex:
    """Shared lines of one shard: their fingerprints and keepers, in perfect-hash order."""

    def __init__(self, lines: np.ndarray, keepers: np.ndarray):
        lines = lines.astype(np.uint64)
        self.number = PerfectHash(lines)
        order = self.number(lines)
        # One spare entry answers for keys without a number.
        self.fingerprints, self.keepers = (np.zeros(len(lines) + 1, kind) for kind in (np.uint64, np.int64))
        self.fingerprints[order], self.keepers[order] = lines, keepers

    def known(self, lines: np.ndarray) -> np.ndarray:
        """Whether each line is shared."""
        lines = lines.astype(np.uint64)
        number = self.number(lines)
        return (number >= 0) & (self.fingerprints[number] == lines)

    def dropped(self, lines: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Whether each line is shared and kept by another document."""
        return self.known(lines) & (self.keepers[self.number(lines.astype(np.uint64))] != docs)


def line_hash(line: bytes, least_characters: int) -> int | None:
    """Hash of a line without white space at its ends and with A-Z lower-cased; None if it is too short."""
    key = line.strip().lower()
    if len(key) < least_characters or len(key.decode(errors="replace")) < least_characters:
        return None
    return int.from_bytes(xxhash.xxh64_digest(key), "big", signed=True)


#: What a row of the shards' input is: a shared line with its keeper, a line to look up, a drop already found.
SHARED, LOOK_UP, FOUND = 0, 1, 2


def line_hashes(docs: DataFrame, least_characters: int, common: LineIndex | None = None) -> DataFrame:
    """``line, doc_id, kind`` for each distinct long line of each document.

    Lines of the ``common`` index are looked up at once: what their document
    loses is ``FOUND``, what it keeps is left out.
    """
    def sort_out(lines: list[int], owners: list[int]) -> pa.RecordBatch:
        line, doc = np.array(lines, np.int64), np.array(owners, np.int64)
        kind = np.full(len(line), LOOK_UP, np.int32)
        if common is not None:
            known = common.known(line)
            left = ~known | common.dropped(line, doc)
            kind[known] = FOUND
            line, doc, kind = line[left], doc[left], kind[left]
        return pa.RecordBatch.from_arrays([pa.array(line), pa.array(doc), pa.array(kind)], ["line", "doc_id", "kind"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, owners = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                own = {line_hash(line, least_characters) for line in (text.as_py() or b"").split(b"\n")} - {None}
                lines += own
                owners += [doc_id] * len(own)
                if len(lines) > 100_000:
                    yield sort_out(lines, owners)
                    lines, owners = [], []
            yield sort_out(lines, owners)

    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(run, "line long, doc_id long, kind int")


def shared_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """``line, keeper, documents`` for the lines found in enough documents."""
    return (lines.groupBy("line").agg(F.max("doc_id").alias("keeper"), F.count("*").alias("documents"))
            .where(F.col("documents") >= least_documents))


def _index(rows: list[pa.RecordBatch]) -> LineIndex:
    columns = [np.concatenate([np.empty(0, np.int64), *(batch.column(i).to_numpy() for batch in rows)]) for i in (0, 1)]
    return LineIndex(*columns)


def _probe_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a shard's index from the shared lines, which come first, then stream the others past it."""
    shared, index = [], None
    for batch in batches:
        kind = batch.column(2).to_numpy()
        if index is None:
            shared.append(batch.filter(pa.array(kind == SHARED)))
        if (kind == SHARED).all():
            continue
        index = index or _index(shared)
        line, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        drop = (kind == FOUND) | ((kind == LOOK_UP) & index.dropped(line, doc))
        yield pa.RecordBatch.from_arrays([pa.array(line[drop]), pa.array(doc[drop])], ["line", "doc_id"])


def dropped_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS,
                  least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``line, doc_id`` for every line that its document loses to the line's keeper.

    Lines so common that they would crowd one shard are looked up while the
    documents are read and then spread by document.
    """
    shared = shared_lines(line_hashes(docs, least_characters), least_documents).checkpoint()
    total = shared.agg(F.sum("documents")).first()[0] or 0
    common = _index(shared.where(F.col("documents") * COMMON_LINES > total).select("line", "keeper")
                    .toArrow().to_batches())
    rows = (shared.select("line", F.col("keeper").alias("doc_id"), F.lit(SHARED).alias("kind"))
            .unionAll(line_hashes(docs, least_characters, common)))
    shard = F.when(F.col("kind") == FOUND, F.col("doc_id")).otherwise(F.col("line"))
    return (rows.repartition(shard).sortWithinPartitions("kind")
            .mapInArrow(_probe_shard, "line long, doc_id long"))


def without_shared_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS,
                         least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``document`` (all columns of ``docs``) and ``lines``: the text left, with line counts.

    A line of at least ``least_characters`` found in ``least_documents``
    documents or more stays only in the one with the largest id.  A null or
    empty text is one empty line.  Documents without an id keep all lines and
    count nowhere; rows with the same id are documents of their own that share
    its lot.  A very long text is held whole by one task.
    """
    drops = (dropped_lines(docs, least_characters, least_documents)
             .groupBy("doc_id").agg(F.collect_set("line").alias("drops")).alias("d"))

    def keep(texts: pa.Array, drops: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(texts.cast(pa.binary()), drops):
            if drop.is_valid:
                lines, drop = (text.as_py() or b"").split(b"\n"), set(drop.as_py())
                left = [line for line in lines if line_hash(line, least_characters) not in drop]
                rows.append((len(lines) - len(left), b"\n".join(left)))
            else:
                rows.append(None)
        return pa.array(rows, pa.struct([("n_dropped", pa.int64()), ("text", pa.binary())]))

    # Only documents that lose lines go through Python.
    text, drops_lines = F.coalesce("document.text", F.lit("")), F.col("d.drops").isNotNull()
    cut = F.arrow_udf(keep, "struct<n_dropped:long, text:binary>")(F.when(drops_lines, text), F.col("d.drops"))
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    return (docs.select(F.struct("*").alias("document")).join(drops, F.expr("document.doc_id = d.doc_id"), "left")
            .select("document", cut.alias("cut"))
            .select("document", F.struct(n_lines.cast("long").alias("n_lines"),
                                         F.coalesce("cut.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                                         F.coalesce(F.col("cut.text").cast("string"), text).alias("text")).alias("lines")))


def deduplicated(docs: DataFrame, **limits) -> DataFrame:
    """The documents with shared lines dropped and ``n_chars``, where there is one, brought up to date."""
    left = without_shared_lines(docs, **limits)
    changed = F.col("lines.n_dropped") > 0
    new = {"text": F.when(changed, F.col("lines.text")).otherwise(F.col("document.text")),
           "n_chars": F.when(changed, F.length("lines.text")).otherwise(F.col("document.n_chars"))
           if "n_chars" in docs.columns else None}
    return left.select(*(new[name].cast(docs.schema[name].dataType).alias(name) if name in new
                         else F.col(f"document.`{name}`") for name in docs.columns))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is left."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    left = without_shared_lines(docs)
    return left.select("document.doc_id", "lines.n_lines", "lines.n_dropped",
                       F.sha2(F.col("lines.text").cast("binary"), 256).alias("kept_sha256"))
