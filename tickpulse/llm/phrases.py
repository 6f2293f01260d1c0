"""Phrases whose words stand together far more often than apart.

Phrases are counted length by length, and only those that extend frequent ones
are counted next.  Inside a task words are numbered by frequency, so a pair of
them is a cell in a table whose busy corner is small: tiles of it with many pairs
are counted in dense arrays, the others by sorting their cells.  The pairs are
then numbered by frequency in turn and paired with the word after them.  Tasks
pass on counts, never occurrences.

Most phrases of two words or more are rare, so they travel as the 64-bit hashes
of their words, many in one row, and are added up in arrays.  Only the frequent
ones get their words back.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.llm.texts import pieces, run_hashes, table

LEAST = 10
LONGEST = 3
#: A phrase goes if a longer one accounts for this share of it, in percent.
COVERED = 50
REPORTED = 2_000
#: Words held by a task before it passes their counts on.
HELD = 500_000
TILE = 512
#: Words of the corpus for each share of its phrases that one task adds up at once.
SHARE = 4_000_000
#: Bits that tell which phrases are frequent.  Should they fill up, more is counted in vain, never less.
FILTER_BITS = 26

_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes(ord(".") if byte in _ENDS else byte for byte in bytes(range(256)).lower())


def words_and_ends(text: bytes) -> list[bytes]:
    """The words between blanks, A-Z lower-cased; every sign that ends a phrase is a ``.`` of its own."""
    return text.translate(_FOLD).replace(b".", b" . ").split()


def tile_counts(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``left * width + right`` in order, and how often each occurs.

    Both are small numbers for frequent things, ``right`` below ``width``.
    """
    across = width // TILE + 1
    tile = left // TILE * across + right // TILE
    busy = np.bincount(tile) * 8 >= TILE * TILE
    sparse = ~busy[tile]
    found = [np.unique(left[sparse] * width + right[sparse], return_counts=True)]
    for number in np.flatnonzero(busy):
        here = tile == number
        cells = np.bincount(left[here] % TILE * TILE + right[here] % TILE, minlength=TILE * TILE)
        cell = np.flatnonzero(cells)
        rows, columns = number // across * TILE + cell // TILE, number % across * TILE + cell % TILE
        found.append((rows * width + columns, cells[cell]))
    codes, counts = (np.concatenate(parts) for parts in zip(*found))
    order = np.argsort(codes)
    return codes[order], counts[order]


def _by_frequency(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``counts`` from the most frequent on, and the rank of each place."""
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return order, rank


def phrase_counts(words: np.ndarray, kinds: int, starts: np.ndarray, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct phrases of ``length`` words that begin at ``starts``: a column for each of their words, and counts."""
    order, rank = _by_frequency(np.bincount(words, minlength=kinds))
    phrase, columns = rank[words[starts]], [order]
    counts = np.bincount(phrase, minlength=kinds)
    for place in range(1, length):
        following = rank[words[starts + place]]
        codes, counts = tile_counts(phrase, following, kinds)
        if place + 1 < length:  # these phrases are numbered by frequency in turn
            by_frequency, place_of = _by_frequency(counts)
            phrase = place_of[np.searchsorted(codes, phrase * kinds + following)]
            codes, counts = codes[by_frequency], counts[by_frequency]
        columns = [*(column[codes // kinds] for column in columns), order[codes % kinds]]
    return [column[counts > 0] for column in columns], counts[counts > 0]


def _cells(hashes: np.ndarray, length: int) -> np.ndarray:
    return run_hashes(hashes, length) >> np.uint64(64 - FILTER_BITS)


def _hashes(words: list[bytes]) -> np.ndarray:
    """The same hashes as Spark's ``xxhash64``, unsigned."""
    return np.array([xxhash.xxh64_intdigest(word, 42) for word in words], np.uint64)


def _packed(phrases: np.ndarray, shares: int) -> Iterator[tuple[int, bytes]]:
    """The columns of ``phrases`` (hashes of the words, then the count) dealt into shares by their words."""
    share = phrases[:-1].sum(axis=0, dtype=np.uint64) % np.uint64(shares)
    order = np.argsort(share, kind="stable")
    phrases, ends = phrases[:, order], np.cumsum(np.bincount(share.astype(np.int64), minlength=shares))
    for number, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
        if start < end:
            yield number, phrases[:, start:end].tobytes()


def _added_up(length: int, least: int):
    """A function that adds up one share of packed phrases, for ``applyInArrow``, and returns those found ``least`` times."""
    def add(key: tuple, packed: pa.Table) -> pa.Table:
        phrases = np.concatenate([np.frombuffer(part.as_buffer(), np.uint64).reshape(length + 1, -1)
                                  for part in packed["phrases"]], axis=1)
        phrases = phrases[:, np.lexsort(phrases[:length])]
        new = np.any(phrases[:length, 1:] != phrases[:length, :-1], axis=0)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        counts = np.add.reduceat(phrases[length], starts)
        often = counts >= least
        columns = [*phrases[:length, starts[often]], counts[often]]
        return pa.table([pa.array([key[0].as_py()] * len(columns[0]), pa.string()), *(column.view(np.int64) for column in columns)],
                        ["lang", *(f"w{place}" for place in range(length)), "a"])

    return add


def _with_words(phrases: DataFrame, words: DataFrame, length: int) -> DataFrame:
    """``lang, phrase, a`` of phrases given by hashes.  Common words stand in very many, so they are looked up in several places."""
    hashes = [f"w{place}" for place in range(length)]
    phrases = phrases.withColumn("copy", F.pmod(F.xxhash64(*hashes), F.lit(16)))
    words = words.select("lang", F.xxhash64("phrase").alias("hash"), "phrase", F.explode(F.expr("sequence(0L, 15L)")).alias("copy"))
    for name in hashes:
        phrases = phrases.join(words.select("lang", "copy", F.col("hash").alias(name), F.col("phrase").alias(f"{name}_word")),
                               ["lang", "copy", name])
    return phrases.select("lang", F.concat_ws(" ", *(f"{name}_word" for name in hashes)).alias("phrase"), "a")


def _counter(length: int, frequent: np.ndarray | None, held_words: int, shares: int = 0):
    """A function that counts the phrases of texts by language, for Spark's ``mapInArrow``.

    Words arrive as one stream for each language.  When many are held, all
    phrases that have begun and ended are counted, and the last words, which may
    begin others, start the next stream.  Counts of single words are rows; those of
    longer phrases are packed into ``shares``.
    """
    def count(stream: np.ndarray, words: list[bytes], hashes: np.ndarray):
        whole = len(stream) - length + 1
        inside = np.all([stream[place:place + whole] > 0 for place in range(length)], axis=0)
        if frequent is not None:
            cells = _cells(hashes[stream], length - 1)
            known = frequent[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1) > 0
            inside &= known[:-1] & known[1:]
        return phrase_counts(stream, len(words), np.flatnonzero(inside), length)

    def passed_on(streams: dict, numbers: dict) -> Iterator[pa.RecordBatch]:
        words = list(numbers)
        hashes, names = _hashes(words), pa.array(words, pa.binary())
        for lang, parts in streams.items():
            stream = np.concatenate(parts)
            if len(stream) >= length:
                columns, counts = count(stream, words, hashes)
                if length > 1:
                    packed = list(_packed(np.stack([*(hashes[column] for column in columns), counts.astype(np.uint64)]), shares))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(packed), pa.string()),
                                                      pa.array([share for share, _ in packed], pa.int64()),
                                                      pa.array([part for _, part in packed], pa.binary())], ["lang", "share", "phrases"])
                    continue
                for at in range(0, len(counts), 100_000):
                    part = slice(at, at + 100_000)
                    phrase = names.take(pa.array(columns[0][part]))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase), pa.string()), phrase,
                                                      pa.array(counts[part])], ["lang", "phrase", "count"])

    def numbered():
        numbers = defaultdict(None, {b".": 0})
        numbers.default_factory = numbers.__len__
        return numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, streams, held = numbered(), defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                for piece in pieces((text.as_py() or b"") + b"\n"):
                    words = words_and_ends(piece)
                    streams[lang].append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                    held += len(words)
                    if held > held_words:
                        yield from passed_on(streams, numbers)
                        words, last, numbers = list(numbers), streams[lang], numbered()
                        tail = np.concatenate(last)[1 - length:] if length > 1 else []
                        streams, held = defaultdict(list), 0
                        streams[lang].append(np.array([numbers[words[number]] for number in tail], np.int64))
        yield from passed_on(streams, numbers)

    return run


def frequent_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """One bit for every hash value, set for the phrases (of ``length`` words) of a table."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_cells(_hashes(phrase.split(b" ")), length) for phrase in batch.column(0).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *found]).astype(np.int64))], ["cell"])

    # At most 2^20 rows of 64 bits each reach the driver, whatever the corpus.
    bits = (phrases.select("phrase").mapInArrow(cells, "cell long").groupBy(F.expr("cell div 64").alias("place"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits")).toArrow())
    frequent = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    frequent[bits["place"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return frequent


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST,
                     held_words: int = HELD) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, a`` for all phrases found ``least`` times, and ``lang, n`` with all words of a language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = (texts.mapInArrow(_counter(1, None, held_words), "lang string, phrase binary, count long")
              .groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("count").alias("a")).checkpoint())
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    shares = 64 + (totals.agg(F.sum("n")).first()[0] or 0) // SHARE
    found = [counts.where(F.col("a") >= least).select("lang", "phrase", F.lit(1).alias("words"), "a").checkpoint()]
    for length in range(2, longest + 1):
        packed = texts.mapInArrow(_counter(length, frequent_filter(found[-1], length - 1), held_words, shares),
                                  "lang string, share long, phrases binary")
        columns = "".join(f"w{place} long, " for place in range(length))
        often = packed.groupBy("lang", "share").applyInArrow(_added_up(length, least), f"lang string, {columns}a long")
        found.append(_with_words(often, found[0], length).select("lang", "phrase", F.lit(length).alias("words"), "a").checkpoint())
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionAll(more)
    return phrases, totals


def _scored(phrases: DataFrame) -> DataFrame:
    """Every phrase of two words or more at its weakest cut: ``l`` and ``r`` count the parts, ``score`` compares them.

    A common word begins or ends very many phrases, so the counts of single words
    are looked up in several places.
    """
    def spread(phrase: str) -> str:
        return f"if(instr({phrase}, ' ') = 0, pmod(xxhash64(whole), 16), 0)"

    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("found"),
                           F.explode(F.expr("if(words = 1, sequence(0L, 15L), array(0L))")).alias("copy"))
    cuts = (phrases.where("words > 1").select("lang", F.col("phrase").alias("whole"), "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumn("first", F.expr("substring_index(whole, ' ', k)"))
            .withColumn("rest", F.expr("substring(whole, length(first) + 2)")))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = (cuts.withColumn("copy", F.expr(spread(name)))
                .join(parts.select("lang", F.col("part").alias(name), "copy", F.col("found").alias(count)), ["lang", name, "copy"]))
    score = F.expr("(1000000 * cast(a as decimal(14,0)) * cast(a as decimal(14,0))) div "
                   "(cast(l as decimal(14,0)) * cast(r as decimal(14,0)))")  # exact up to 10^14 words
    return (cuts.groupBy("lang", F.col("whole").alias("phrase"), "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, reported: int = REPORTED,
                 held_words: int = HELD) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``reported`` best phrases of each language.

    A phrase found ``a`` times is cut in two where that fits worst; ``score`` is
    a million times ``a * a / (l * r)`` for parts found ``l`` and ``r`` times among
    the ``n`` words of the language.  Phrases that mostly occur inside one longer
    phrase are left out.  A null language is ``und``; null and empty texts hold no
    words; repeated rows count each time.
    """
    phrases, totals = frequent_phrases(docs, least, longest, held_words)
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
                      start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (_scored(phrases).join(longer, ["lang", "phrase"], "left")
            .where(F.expr(f"longer is null or 100 * longer < {COVERED} * a")))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a language come first, so that no task ranks a whole language.
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= reported)
    return (kept.join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long")))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations(table(spark, data_dir, "documents"))
