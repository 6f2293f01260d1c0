"""A factorisation machine that tells well-formed documents from junk.

A document is a sparse vector of hashed words and of its structure: shares of
symbols, capitals, digits and repeated words, and its length, each as one of
a few levels.  Pairwise interactions have low rank, so a score takes linear
time: the sum over factors of (square of sums - sum of squares) / 2.
"""

from __future__ import annotations

import math
import zlib
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.labelled import labelled_sample
from tickpulse.llm.texts import held_fold, per_text, table

FACTORS = 8
WORD_BUCKETS = 1 << 14
LEVELS = 33
#: Labelled documents to learn from, at most, for each label.
SAMPLE_PER_CLASS = 4_000

_SPACE = b" \t\n\r\x0b\f"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}[]=\\/_~^@+"
_MARKS = b"!?.,;:"


def structure(text: bytes, words: list[bytes]) -> list[int]:
    """Structure statistics as levels 0 to 32; shares get finer levels near zero."""
    size = len(text.translate(None, _SPACE)) or 1
    count = lambda drop: (len(text) - len(text.translate(None, drop))) / size
    n = len(words) or 1
    shares = [count(_UPPER), count(_DIGITS), count(_SYMBOLS), count(b"!"), count(b"|"), count(_MARKS),
              len(set(words)) / n, sum(map(eq, words, words[1:])) / n, min(size / n / 32, 1.0),
              text.count(b"\n") / n]
    return [int(32 * math.sqrt(min(share, 1.0))) for share in shares] + [len(words).bit_length()]


STRUCTURE = 11
FEATURES = STRUCTURE * LEVELS + WORD_BUCKETS


def features(text: bytes) -> tuple[list[int], list[float]]:
    """Feature numbers and values of a text; an empty text has its structure only."""
    words = text.split()
    levels = [at * LEVELS + level for at, level in enumerate(structure(text, words))]
    hashed = [STRUCTURE * LEVELS + zlib.crc32(word) % WORD_BUCKETS for word in set(words)]
    return levels + hashed, [1.0] * len(levels) + [1.0 / math.sqrt(len(hashed) or 1)] * len(hashed)


class FactorisationMachine:
    def __init__(self, size: int = FEATURES, factors: int = FACTORS, seed: int = 1):
        self.bias = 0.0
        self.weights = np.zeros(size)
        self.factors = np.random.default_rng(seed).normal(0, 0.01, (size, factors))

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """Probability of label 1 for one document."""
        parts = self.factors[index] * value[:, None]
        pairs = (parts.sum(0) ** 2 - (parts ** 2).sum(0)).sum() / 2
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + self.weights[index] @ value + pairs))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 6, rate: float = 0.1,
            decay: float = 1e-4, seed: int = 2) -> FactorisationMachine:
        """Learn by AdaGrad steps on the log loss, one document at a time."""
        order = np.random.default_rng(seed)
        seen_w, seen_v = np.full(self.weights.shape, 1e-2), np.full(self.factors.shape, 1e-2)
        for _ in range(rounds):
            for at in order.permutation(len(rows)):
                index, value, label = rows[at]
                error = self.score(index, value) - label
                own = self.factors[index]
                sums = value @ own
                step_w = error * value + decay * self.weights[index]
                step_v = error * value[:, None] * (sums - own * value[:, None]) + decay * own
                seen_w[index] += step_w ** 2
                seen_v[index] += step_v ** 2
                self.weights[index] -= rate * step_w / np.sqrt(seen_w[index])
                self.factors[index] -= rate * step_v / np.sqrt(seen_v[index])
                self.bias -= 0.01 * error
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, held_out=None,
                per_class: int = SAMPLE_PER_CLASS) -> FactorisationMachine:
    """Learn from at most ``per_class`` labelled documents of each label; without any, all score 0.5."""
    sample = labelled_sample(docs, labels, "quality", F.lit(False) if held_out is None else held_out, per_class)
    vector = per_text(features, "struct<index:array<int>, value:array<double>>")(F.col("text"))
    rows = sample.select(vector.alias("x"), "label", F.xxhash64("text").alias("order")).select("x.*", "label", "order")
    learned = sorted(rows.toLocalIterator(), key=lambda row: row["order"])
    return FactorisationMachine().fit(
        [(np.array(row["index"]), np.array(row["value"]), row["label"]) for row in learned])


def quality_score(model: FactorisationMachine, text: str = "text"):
    """Probability that a text is well formed; null counts as empty."""
    def score(value: bytes) -> float:
        index, values = features(value)
        return model.score(np.array(index), np.array(values))

    return per_text(score, "double")(F.col(text))


def well_formed(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is at least one half, with their columns unchanged."""
    return docs.where(quality_score(fit_quality(docs, labels)) >= 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out third."""
    docs, held_out = table(spark, data_dir, "documents"), held_fold(3, 1)
    model = fit_quality(docs, table(spark, data_dir, "labels"), held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
