"""Remove long passages that stand more than once anywhere in the corpus, to the byte.

Every 400-byte string has an anchor: its least 32-byte gram by hash.  Equal
strings have equal anchors at the same place, so only texts around equal
anchors are compared.  They are laid out under their anchor, one row for each
text, and sorted column by column from the right: each round inserts one
symbol of every text, which updates the order of all rows (a Burrows-Wheeler
step) and the common prefix of neighbours.  A string is repeated where a
neighbour shares its 400 bytes.  Columns lie in a file that each round reads on.

An anchor inside a passage that a large part of the corpus holds would have too
many texts for one task.  Their strings are counted by hash instead, each alone.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.texts import per_text, table

LENGTH = 400
GRAM = 32
#: Bytes hashed at a time, which bounds the memory of very long texts; places within fit in 20 bits.
PIECE = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
#: Texts laid out at a time; the strings of an anchor with more are counted by hash.
CROWD = 100_000

_RUNS = "array<struct<gram:long, content:long, before:int, windows:int, starts:array<int>>>"


def _string_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place on, by joining ever longer neighbours."""
    hashes, width = symbols.astype(np.uint64) + np.uint64(1), 1
    while width < length:
        step = min(width, length - width)  # the last two may overlap
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        width += step
    return hashes


def _least_from(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` keys from each place on."""
    blocks = -(-len(keys) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchored_runs(text: bytes, length: int = LENGTH) -> list[tuple]:
    """Neighbouring strings of ``length`` bytes with one anchor, as runs.

    A run has its anchor's gram, a hash of its whole text, the bytes before the
    anchor, the number of strings, and the places where it starts in this text.
    """
    runs: dict[int, tuple] = {}
    for at in range(0, len(text) - length + 1, PIECE):
        part = text[at:at + PIECE + length - 1]
        hashes = _string_hashes(np.frombuffer(part, np.uint8), GRAM)
        keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)  # the leftmost of equal grams
        anchors = (_least_from(keys, length - GRAM + 1) & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        ends = np.r_[starts[1:], len(anchors)]
        places = anchors[starts]
        for start, end, place, gram in zip(starts.tolist(), ends.tolist(), places.tolist(),
                                           hashes[places].view(np.int64).tolist()):
            digest = xxhash.xxh64_digest(part[start:end + length - 1], 42)
            content = int.from_bytes(digest, "big", signed=True)
            runs.setdefault(content, (gram, content, place - start, end - start, []))[-1].append(at + start)
    return list(runs.values())


class ColumnFile:
    """Texts aligned by their anchor, stored column by column in one temporary file of the task."""

    def __init__(self, left: int, width: int):
        self.left, self.width, self.blocks = left, width, []
        self.file, self.size = tempfile.TemporaryFile(), 0

    def add(self, texts: list[bytes], before: np.ndarray) -> None:
        rows = np.zeros((len(texts), self.width), np.uint8)
        for row, text, shift in zip(rows, texts, (self.left - before).tolist()):
            row[shift:shift + len(text)] = np.frombuffer(text, np.uint8)
        self.file.write(np.ascontiguousarray(rows.T).tobytes())
        self.blocks.append((self.size, len(texts)))
        self.size += rows.size

    def columns(self) -> Iterator[tuple[int, np.ndarray]]:
        """Place from the anchor and the symbols there, from the last column to the first."""
        self.file.flush()
        for column in reversed(range(self.width)):
            parts = [os.pread(self.file.fileno(), rows, start + column * rows) for start, rows in self.blocks]
            yield column - self.left, np.frombuffer(b"".join(parts), np.uint8)


def repeated_strings(columns: Iterator[tuple[int, np.ndarray]], groups: np.ndarray, before: np.ndarray,
                     sizes: np.ndarray, length: int) -> list[tuple[np.ndarray, int]]:
    """Where strings of ``length`` bytes start or stop being repeated within a group.

    ``groups`` is sorted.  Returns, from the last column to the first, the rows
    whose state changes at each place.
    """
    order = np.arange(len(groups))
    common = np.zeros(len(groups) + 1, np.int32)  # bytes shared with the row above, from this column on
    state, changes = np.zeros(len(groups), bool), []
    for place, symbols in columns:
        inside = (place >= -before) & (place < sizes - before)
        keys = (groups * 257 + np.where(inside, symbols.astype(np.int64), 256))[order]
        moved = np.argsort(keys, kind="stable")
        above, below = moved[:-1], moved[1:]
        same = np.flatnonzero((keys[above] == keys[below]) & (keys[below] % 257 != 256))
        shared = np.zeros_like(common)
        if len(same):
            # What two rows share is the least that any neighbours between them share.
            between = np.stack([above[same] + 1, below[same] + 1], 1).ravel()
            shared[same + 1] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[moved], shared
        now = np.zeros(len(groups), bool)
        now[order] = (common[:-1] >= length) | (common[1:] >= length)
        changes.append((np.flatnonzero(now != state), place))
        state = now
    changes.append((np.flatnonzero(state), -int(before.max(initial=0)) - 1))
    return changes


def _compare(length: int, crowd: int):
    """A function that finds the repeated strings of texts sorted by gram, for Spark's ``mapInArrow``."""
    left = length - GRAM

    def repeats(texts: list[pa.RecordBatch]) -> pa.RecordBatch:
        file, sizes = ColumnFile(left, left + length), []
        for batch in texts:
            pieces = batch.column(3).to_pylist()
            file.add(pieces, batch.column(2).to_numpy())
            sizes.append(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        gram, content, before = (np.concatenate([batch.column(i).to_numpy() for batch in texts]) for i in range(3))
        groups = np.cumsum(np.r_[False, gram[1:] != gram[:-1]])
        changes = repeated_strings(file.columns(), groups, before, np.concatenate(sizes), length)
        rows = np.concatenate([rows for rows, _ in changes])
        places = np.repeat([place for _, place in changes], [len(rows) for rows, _ in changes])
        by_row = np.argsort(rows, kind="stable").reshape(-1, 2)  # each start of repeats, from the right, with its end
        row, last, first = rows[by_row[:, 0]], places[by_row[:, 0]], places[by_row[:, 1]] + 1
        return pa.RecordBatch.from_arrays(
            [pa.array(gram[row]), pa.array(content[row]), pa.array((first + before[row]).astype(np.int32)),
             pa.array((last + before[row]).astype(np.int32))], ["gram", "content", "first", "last"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            grams = batch.column(0).to_numpy()
            start = int((grams == grams[-1]).argmax())  # the last gram may go on in the next batch
            goes_on = start == 0 and held and held[-1].column(0)[-1].as_py() == grams[0]
            if sum(map(len, held)) + start >= crowd and not goes_on:
                yield repeats([*held, batch.slice(0, start)])
                held, batch = [], batch.slice(start)
            held.append(batch)
        if held:
            yield repeats(held)

    return compare


def counted_strings(pieces: DataFrame, length: int) -> DataFrame:
    """``gram, content, first, last``: the strings that more than one of ``pieces`` holds, as runs.

    Strings that many pieces share are summed before they are shuffled.
    """
    def hashes(piece: bytes) -> list[int]:
        return _string_hashes(np.frombuffer(piece, np.uint8), length).view(np.int64).tolist()

    strings = pieces.select("gram", "content", F.posexplode(per_text(hashes, "array<long>")(F.col("piece"))).alias("at", "string"))
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    places = (strings.join(repeated, "string").groupBy("gram", "content")
              .agg(F.sort_array(F.collect_list("at")).alias("at")))  # no more than a run has strings
    edge = lambda step: F.array_except("at", F.transform("at", lambda at: at + step))
    return places.select("gram", "content", F.inline(F.arrays_zip(edge(1).alias("first"), edge(-1).alias("last"))))


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``doc_id, spans``: the bytes of each document covered by strings found elsewhere too.

    ``docs`` has ``doc_id``, never null, and ``text``.  Equal runs of strings are
    repeated as a whole and are counted by hash alone; only runs that share an
    anchor but differ are compared, one text for each distinct run.
    """
    runs = docs.select("doc_id", F.inline(per_text(lambda text: anchored_runs(text, length), _RUNS)(F.col("text"))))
    times = F.sum(F.size("starts"))
    grams = (runs.groupBy("gram").agg(times.alias("times"), (F.min("content") < F.max("content")).alias("differ"),
                                      (F.count("*") > crowd).alias("crowded"))
             .where("times > 1").select("gram", "differ", "crowded"))
    shared = runs.join(grams, "gram").checkpoint()
    distinct = shared.groupBy("gram", "content", "differ", "crowded").agg(times.alias("times"), F.min(F.struct(
        "doc_id", F.col("starts")[0].alias("start"), "before", "windows")).alias("sample"))
    whole = distinct.where("times > 1").select(
        "gram", "content", F.lit(0).alias("first"), (F.col("sample.windows") - 1).alias("last"))
    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("windows") + length - 1)

    def pieces(which: str) -> DataFrame:
        return (distinct.where("differ").where(which).select("gram", "content", "sample.*").join(docs, "doc_id")
                .select("gram", "content", "before", piece.alias("piece"))
                .where(F.xxhash64("piece") == F.col("content")))  # an id may be there twice, with other text

    parts = (pieces("not crowded").repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_compare(length, crowd), "gram long, content long, first int, last int"))
    if not shared.where("differ and crowded").isEmpty():
        parts = parts.unionAll(counted_strings(pieces("crowded"), length))
    start = F.explode("starts")
    return (shared.join(whole.unionAll(parts), ["gram", "content"])
            .select("doc_id", "first", "last", start.alias("start"))
            .groupBy("doc_id").agg(F.collect_list(F.struct(
                (F.col("start") + F.col("first")).alias("start"),
                (F.col("start") + F.col("last") + length).alias("end"))).alias("spans")))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text without its spans, and the merged spans."""
    rows = []
    for text, found in zip(texts.cast(pa.binary()), spans):
        text, merged = text.as_py() or b"", []
        for span in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
            if merged and span[0] <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], span[1]))
            else:
                merged.append(span)
        edges = [0, *(edge for span in merged for edge in span), len(text)]
        rows.append((b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), merged))
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct(
        [("start", pa.int32()), ("end", pa.int32())])))]))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, text, left`` for every row: ``left.kept`` bytes and the removed ``left.spans``.

    All copies of a repeated string go, also within one document.  Null and empty
    texts have nothing to remove; neither have rows without an id, which no
    other text is compared with.
    """
    cut = F.arrow_udf(_cut, "struct<kept:binary, spans:array<struct<start:int, end:int>>>")
    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    unknown = docs.where(F.col("doc_id").isNull()).select("doc_id", "text")
    spans = repeated_spans(known, length)
    none = F.lit(None).cast("array<struct<start:int, end:int>>")
    rows = known.join(spans, "doc_id", "left").unionAll(unknown.withColumn("spans", none))
    return rows.select("doc_id", "text", cut("text", "spans").alias("left"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a digest of what is left."""
    left = without_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("left.spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return left.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("left.spans").cast("long").alias("n_spans"),
        F.sha2("left.kept", 256).alias("kept_sha256"))
