"""Find benchmark passages in training texts with a generalised suffix automaton.

The automaton holds every word sequence of the test items.  A text's words
stream through it once; at each word it gives the longest sequence ending there
that some item contains.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.texts import fold, folded_words, per_text, table
from tickpulse.session import fresh_folder

WINDOW = 13
COVERAGE = 0.05
#: Item words per automaton: bounds what a task holds and the driver sends.
AUTOMATON_WORDS = 500_000

_FOUND = "struct<n_words:long, spans:array<struct<start:int, end:int>>, items:array<string>>"


class SuffixAutomaton:
    """All word sequences of several items, with the items that hold each window.

    A window is ``window`` consecutive words of an item, or the whole of an item
    that has fewer words but not none.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        #: For each state: (window length, items) of the windows that end there.
        self.windows: list[dict[int, set]] = [{} for _ in self.next]
        for item, words in items:
            size = min(window, len(words))
            for end, (state, length) in enumerate(self.matches(words), 1):
                if size and end >= size:
                    self.windows[self._holder(state, size)].setdefault(size, set()).add(item)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            for size, found in self.windows[self.link[state]].items():
                self.windows[state].setdefault(size, found)

    def _state(self, length: int, arcs: dict, link: int) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for exactly the sequences of ``state`` followed by ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return self._split(last, word, known)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _holder(self, state: int, length: int) -> int:
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]):
        """At each word: the state and length of the longest item sequence ending there."""
        arcs, link, lengths = self.next, self.link, self.length
        state = length = 0
        for word in words:
            onward = arcs[state].get(word)
            while onward is None and state:
                state = link[state]
                length = lengths[state]
                onward = arcs[state].get(word)
            if onward is None:
                length = 0
            else:
                state, length = onward, length + 1
            yield state, length

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words inside windows, merged, and the items whose windows occur."""
        spans, items, windows = [], set(), self.windows
        for end, (state, length) in enumerate(self.matches(words), 1):
            if not windows[state]:
                continue
            sizes = [size for size in windows[state] if size <= length]
            for size in sizes:
                items |= windows[state][size]
            if sizes:
                start = end - max(sizes)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, items


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Rows of ``docs`` with ``found``: the word count, hit word spans and ids of the items found.

    Test items are read in blocks of about ``automaton_words`` words.  Each
    block's hits are written before the next block is read, so one automaton is
    held at a time and any number of items fits.  Null texts have no words; an
    item without an id still hits but is not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text")
    n_words = items.agg(F.sum(F.size(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0]
    blocks = math.ceil((n_words or 1) / automaton_words)

    def hits(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toLocalIterator()
        automaton = SuffixAutomaton([(row["id"], folded_words((row["text"] or "").encode())) for row in rows], window)
        return _finder(automaton)(F.col("text")).alias("found")

    if blocks == 1:
        return docs.withColumn("found", hits(0))
    # Equal rows have equal hits, so the blocks' results meet by the row's id and text.
    key = F.struct("doc_id", F.xxhash64("text"), F.length("text"))
    folder = fresh_folder(docs.sparkSession, "benchmark-hits")
    for block in range(blocks):
        docs.select(key.alias("key"), hits(block)).distinct().write.mode("append").parquet(folder)
    merged = docs.sparkSession.read.parquet(folder).groupBy("key").agg(F.struct(
        F.max("found.n_words").alias("n_words"),
        _merged(F.flatten(F.collect_list("found.spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("found.items"))).alias("items")).alias("found")).alias("m")
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key")).alias("k")
    return keyed.join(merged, F.col("k.key").eqNullSafe(F.col("m.key"))).select("row.*", "m.found")


def _finder(automaton: SuffixAutomaton):
    def find(value: bytes):
        words = folded_words(value)
        spans, items = automaton.find(words)
        return len(words), spans, sorted(item for item in items if item is not None)

    return per_text(find, _FOUND)


def _merged(spans: Column) -> Column:
    """Spans sorted by start with overlapping and touching ones joined."""
    joined = lambda done, span: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= span["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"),
            F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end"))))
    ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int, end:int>>"), joined)


def n_hit() -> Column:
    return F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def contaminated(coverage: float = COVERAGE) -> Column:
    """True where benchmark windows cover at least ``coverage`` of a text's words."""
    return (n_hit() > 0) & (n_hit() >= coverage * F.col("found.n_words"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents whose words are not covered by benchmark windows to ``coverage`` or more."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return benchmark_hits(packed, benchmark).where(~contaminated(coverage)).select("document.*")


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words of their spans; what stands around the spans stays."""
    rows = []
    for text, cuts in zip(texts.cast(pa.binary()), spans):
        text, kept, at = text.as_py(), [], 0
        places = [word.span() for word in re.finditer(rb"[^ ]+", fold(text))]
        for cut in cuts.as_py():
            kept.append(text[at:places[cut["start"]][0]])
            at = places[cut["end"] - 1][1]
        rows.append(b"".join([*kept, text[at:]]).decode(errors="replace"))
    return pa.array(rows, pa.string())


def without_passages(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """All documents, with benchmark passages cut from their texts and ``n_chars``, where there is one, brought up to date.

    A passage of at least ``words`` words always goes; shorter ones go where
    passages cover the text to ``coverage`` or more.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    long_ones = F.filter("found.spans", lambda span: span["end"] - span["start"] >= words)
    cuts = F.when(contaminated(coverage), F.col("found.spans")).otherwise(long_ones)
    found = benchmark_hits(packed, benchmark).select("document", "text", cuts.alias("cuts"))
    text = F.when(F.size("cuts") > 0, F.arrow_udf(_cut, "string")(F.coalesce("text", F.lit("")), "cuts")).otherwise(F.col("text"))
    left = found.select("document", (F.size("cuts") > 0).alias("changed"), text.alias("left"))
    new = {"text": F.col("left"),
           "n_chars": F.when(F.col("changed"), F.length("left")).otherwise(F.col("document.n_chars"))
           if "n_chars" in docs.columns else None}
    return left.select(*(new[name].cast(docs.schema[name].dataType).alias(name) if name in new
                         else F.col(f"document.`{name}`") for name in docs.columns))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far benchmark items cover each document, and which items they are."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, table(spark, data_dir, "benchmark"))
    items = F.array_sort("found.items")
    return found.select(
        "doc_id", "found.n_words", n_hit().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))
