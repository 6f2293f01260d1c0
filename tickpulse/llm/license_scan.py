"""Find licence notices in documents by an exact set-similarity join.

A text block is a run of words as long as a template.  It matches when it
holds at least the template's share of the template's distinct words.  Words
are ordered rarest first over the whole corpus, so a block can only match if it
holds one of the template's few rarest words (prefix filter), is long enough
(length filter) and has enough template words left after the first shared one
(positional filter).  Only blocks that pass are compared.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.texts import folded_words, per_text, table


@dataclass(frozen=True)
class Template:
    text: str
    label: str
    share: float = 0.8
    phrase: bool = False  # the words must also stand in this order


#: Phrases that name a licence wherever they stand.
PHRASES = (
    Template("cc by", "cc-by", 1.0, True),
    Template("general public license", "gpl", 1.0, True),
    Template("all rights reserved", "reserved", 1.0, True),
)

#: Usual wording of licence notices.
NOTICES = (
    Template("licensed under the apache license version 2 0", "apache-2.0"),
    Template("released under the mit license", "mit"),
    Template("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    Template("this work is licensed under the gnu general public license version 3", "gpl"),
    Template("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    Template("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    Template("this source code form is subject to the terms of the mozilla public license", "mpl-2.0"),
    Template("this is free and unencumbered software released into the public domain", "unlicense"),
)

_MATCH = """struct<n_words:long, n_base:long, first_word:long, last_word:long,
    base_labels:array<string>, labels:array<string>, score:double,
    blocks:array<struct<start:int, end:int, label:string, containment:double>>>"""


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each word of a fixed vocabulary occurs in all texts."""

    def count(value: bytes):
        found = Counter(w for w in folded_words(value) if w in vocabulary)
        return [(w.decode(), n) for w, n in found.items()]

    counted = per_text(count, "array<struct<word:string, n:long>>")
    rows = (docs.select(F.explode(counted(F.col(text))).alias("found"))
            .groupBy("found.word").agg(F.sum("found.n").alias("n")).collect())
    return {row["word"].encode(): row["n"] for row in rows}


class TemplateIndex:
    """Templates under their rarest words, ready to probe with a text's words."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[bytes, int]):
        self.templates, self.prefixes = [], {}
        for number, template in enumerate(templates):
            words = folded_words(template.text.encode())
            ranked = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            needed = math.ceil(template.share * len(ranked) - 1e-9)
            self.templates.append((template, words, frozenset(ranked), needed))
            for position, word in enumerate(ranked[:len(ranked) - needed + 1]):
                self.prefixes.setdefault(word, []).append((number, position))

    def blocks(self, words: list[bytes]):
        """Every matching block as (start, end, template, containment), by start."""
        found = {}
        for at, word in enumerate(words):
            for number, position in self.prefixes.get(word, ()):
                template, wanted, distinct, needed = self.templates[number]
                if len(distinct) - position < needed:
                    continue
                for start in range(max(0, at - len(wanted) + 1), at + 1):
                    if words[start] not in distinct or (start, number) in found:
                        continue
                    block = words[start:start + len(wanted)]
                    shared = len(distinct.intersection(block)) if len(block) >= needed else 0
                    matches = shared >= needed and (not template.phrase or block == wanted)
                    found[start, number] = matches and (
                        start, start + len(block), template, shared / len(distinct))
        return sorted((b for b in found.values() if b), key=lambda b: (b[0], b[1], b[2].label))


def license_blocks(docs: DataFrame, text: str = "text",
                   phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES):
    """A struct column describing the licence blocks of each text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the
    phrases; ``labels``, ``score`` (the best containment) and ``blocks`` cover
    notices too.  Null and empty texts have no words and match nothing.  The
    templates are a fixed list, so they travel with the function.
    """
    templates = phrases + notices
    vocabulary = {w for t in templates for w in folded_words(t.text.encode())}
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary, text))

    def scan(value: bytes):
        words = folded_words(value)
        blocks = index.blocks(words)
        starts = [start for start, _, template, _ in blocks if template.phrase]
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                sorted({t.label for _, _, t, _ in blocks if t.phrase}),
                sorted({t.label for _, _, t, _ in blocks}),
                max((share for *_, share in blocks), default=0.0),
                [(start, end, t.label, share) for start, end, t, share in blocks])

    return per_text(scan, _MATCH)(F.col(text))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the naming phrases."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", license_blocks(docs).alias("m"))
    return found.select(
        "doc_id", "m.n_words", "m.n_base", "m.first_word", "m.last_word",
        F.array_join("m.base_labels", ",").alias("base_labels"),
        F.array_join("m.labels", ",").alias("labels"), "m.score")
