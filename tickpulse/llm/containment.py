"""Fingerprints that estimate how much of one document another contains.

A fingerprint keeps every hash of a document's word shingles that lies below a
fixed fraction of the hash range.  It therefore grows with the document, and the
share of hashes that two fingerprints have in common estimates the share of
text, however unequal the documents are.  The union of two fingerprints is the
fingerprint of both documents together.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.texts import pieces, run_hashes, table

SHINGLE = 5
#: One shingle hash in so many is kept.
SCALE = 8
#: Hashes have 48 bits, which are eight characters of a printed fingerprint.
BITS = 48
_UNUSED = np.uint64(64 - BITS)


def _retained(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes below the fraction, in order; the least hash where none lies below."""
    distinct = np.unique(hashes)
    return distinct[:max(1, np.searchsorted(distinct, np.uint64((1 << BITS) // SCALE)))]


def fingerprint(text: bytes, shingle: int = SHINGLE) -> np.ndarray:
    """The retained shingle hashes of a text, A-Z lower-cased.

    A text with fewer words than a shingle is one shingle; one without words
    has an empty fingerprint.  Long texts are read in pieces.
    """
    kept, last = [], np.empty(0, np.uint64)
    for piece in pieces(text):
        words = np.array([xxhash.xxh64_intdigest(word) for word in piece.lower().split()], np.uint64)
        words = np.concatenate([last, words])
        if len(words) >= shingle:
            kept.append(_retained(run_hashes(words, shingle) >> _UNUSED))
        last = words[-(shingle - 1):]
    if not kept and len(last):
        kept = [run_hashes(last, len(last)) >> _UNUSED]
    return merged(*kept)


def merged(*fingerprints: np.ndarray) -> np.ndarray:
    """The fingerprint of several documents together, from theirs."""
    together = np.concatenate([np.empty(0, np.uint64), *fingerprints])
    return _retained(together) if len(together) else together


def contained(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the first document's shingles that the other has; 1 if both have none."""
    if not len(one):
        return float(not len(other))
    return float(np.isin(one, other, assume_unique=True).mean())


def printed(hashes: np.ndarray) -> str:
    """A fingerprint as text: eight base64 characters for each hash, in ascending order."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def parsed(text: str) -> np.ndarray:
    """The fingerprint that ``printed`` gave as text."""
    low = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, BITS // 8)
    return np.pad(low, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def beside_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, ahead`` in partitions sorted by descending id, each ended by the row that follows it.

    The rows marked ``ahead`` are copies of the first rows of the next partition
    (for the last one, of the first), so every row finds its successor in its own
    partition.  Null ids come last; rows with equal ids are ordered by a hash of
    their texts.  Every text is shuffled once.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.struct(F.col("doc_id").isNull(), F.coalesce(F.bitwise_not("doc_id"), F.lit(0)), F.xxhash64("text"))
    rows = docs.select("doc_id", "text", order.alias("order"))
    # One row for each partition, so this is small whatever the corpus.
    heads = sorted(tuple(row[0]) for row in rows.select("order").repartitionByRange(parts, "order")
                   .groupBy(F.spark_partition_id()).agg(F.min("order")).select("min(order)").collect())

    def places(order: pa.Array) -> pa.Array:
        """Twice the partition of each row; for the first row of a partition also the odd place ahead of it."""
        found = []
        for key in zip(*(field.to_pylist() for field in order.flatten())):
            part = bisect_right(heads, key) - 1
            found.append([2 * part, 2 * ((part - 1) % len(heads)) + 1] if heads[part] == key else [2 * part])
        return pa.array(found, pa.list_(pa.int32()))

    placed = rows.select("*", F.explode(F.arrow_udf(places, "array<int>")("order")).alias("place"))
    return (placed.repartitionById(max(1, len(heads)), F.expr("cast(place div 2 as int)"))
            .sortWithinPartitions("place", "order").select("doc_id", "text", F.expr("place % 2 = 1").alias("ahead")))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, the same text with its last third replaced, and compare both and the next text."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    before = None
    for batch in batches:
        rows = []
        for doc_id, raw, ahead in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
            raw = raw.as_py() or b""
            text, own = raw.decode(errors="replace"), fingerprint(raw)
            if before:
                last_id, last, last_own = before
                third = len(last) // 3
                edited = (last[:len(last) - third] + text[:third]).encode()
                new = fingerprint(edited)
                rows.append((last_id, len(last), hashlib.sha256(edited).hexdigest(), printed(last_own), printed(new),
                             contained(last_own, new), contained(last_own, own)))
            before = (doc_id.as_py(), text, own)
            if ahead:  # only the first of them follows a row of this partition
                before = None
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types)], names)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how much of it the copy and the next document hold.

    In the copy, the start of the next document (by descending id, the first one
    after the last) replaces the last third.  A null text counts as empty, and
    the only document of a table is its own successor.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return beside_next(docs).mapInArrow(
        _compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double")
