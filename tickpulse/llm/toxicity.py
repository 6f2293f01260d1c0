"""Tag toxic words with a linear-chain conditional random field.

Labels exist for whole documents only, so tokens are labelled first: a word that
appears in toxic documents far more often than chance allows is labelled toxic
there, every other token plain.  Occurrences count once per neighbourhood, so
copies of one passage are no evidence.  The field learns from those tokens; its
forward-backward marginals give each document a score and the places that
caused it.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.labelled import labelled_sample
from tickpulse.llm.texts import fold, folded_words, held_fold, per_text, table

#: Labelled documents to learn from, at most, for each label.
SAMPLE_PER_CLASS = 2_000
#: How many times more frequent a word must be in toxic documents; languages and topics alone shift less.
LIFT = 10
#: Words before and after a known word in a training sequence.
REACH = 3
PLAIN, TOXIC = 0, 1


def neighbourhoods(text: bytes) -> list[tuple[str, int]]:
    """Each word with a hash of the words beside it."""
    words = [b"", *folded_words(text), b""]
    return list({(words[i].decode(errors="replace"), zlib.crc32(words[i - 1] + b" " + words[i + 1]))
                 for i in range(1, len(words) - 1)})


def toxic_words(sample: DataFrame) -> list[str]:
    """All words of ``sample`` (``text, label``) tied to label 1 beyond chance among as many words.

    The field knows these by name; all others are one word to it.
    """
    near = per_text(neighbourhoods, "array<struct<word:string, beside:long>>")(F.col("text"))
    counts = (sample.select("label", F.explode(near).alias("n")).select("label", "n.*").distinct()
              .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("plain"))
              .checkpoint())
    total = counts.agg(F.sum("toxic"), F.sum("plain"), F.count("*")).first()
    if not total[0] or not total[1]:
        return []
    share = total[0] / (total[0] + total[1])
    both = F.col("toxic") + F.col("plain")
    excess = lambda n, part: F.when(n > 0, n * F.log(n / (both * part))).otherwise(0.0)
    ratio = 2 * (excess(F.col("toxic"), share) + excess(F.col("plain"), 1 - share))
    frequent = F.col("toxic") * total[1] > LIFT * F.col("plain") * total[0]
    tied = counts.where(frequent & (ratio > 2 * math.log(total[2])))
    return [row["word"] for row in tied.orderBy(ratio.desc(), "word").collect()]


class ToxicityField:
    """A two-state chain over words; unknown words share one weight.

    Both ends of a text border on a plain state.  Long runs of unknown words are
    powers of one matrix, so only known words cost time.
    """

    def __init__(self, words: list[str]):
        self.known = {word.encode(): number for number, word in enumerate(words, 1)}
        self.weights = np.zeros(len(words) + 1)  # of the toxic state, by word
        self.moves = np.zeros((2, 2))

    def numbers(self, text: bytes) -> list[int]:
        return [self.known.get(word, 0) for word in folded_words(text)]

    def windows(self, text: bytes) -> list[list[int]]:
        """Training sequences: each known word with its surroundings, or the start of a text without any."""
        numbers = [0] * REACH + self.numbers(text) + [0] * (2 * REACH + 1)
        centres = [i for i, number in enumerate(numbers) if number] or [REACH]
        return [numbers[i - REACH:i + REACH + 1] for i in centres]

    def fit(self, sequences: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.3) -> ToxicityField:
        """Climb the conditional log-likelihood of equally long sequences with token labels."""
        count, length = sequences.shape
        if not count:
            return self
        bordered = np.pad(labels, ((0, 0), (1, 1)))
        seen_moves = np.zeros((2, 2))
        np.add.at(seen_moves, (bordered[:, :-1], bordered[:, 1:]), 1 / count)
        seen_words = np.bincount(sequences.ravel(), labels.ravel(), len(self.weights)) / count
        past_w, past_m = np.full(self.weights.shape, 1e-8), np.full((2, 2), 1e-8)
        for _ in range(rounds):
            step = np.exp(self.moves)
            emit = np.stack([np.ones(sequences.shape), np.exp(self.weights[sequences])], -1)
            ahead, behind = np.zeros((length + 2, count, 2)), np.zeros((length + 2, count, 2))
            ahead[0, :, PLAIN] = behind[-1, :, PLAIN] = 1
            for t in range(length):
                ahead[t + 1] = (ahead[t] @ step) * emit[:, t]
                back = length - t
                behind[back] = ((behind[back + 1] * (emit[:, back] if back < length else 1)) @ step.T)
            total = (ahead[-2] @ step)[:, PLAIN]
            marginal = (ahead[1:-1] * behind[1:-1])[..., TOXIC].T / total[:, None]
            mean_moves = np.zeros((2, 2))
            for t in range(length + 1):
                arriving = behind[t + 1] * (emit[:, t] if t < length else 1)
                mean_moves += (ahead[t][:, :, None] * step * arriving[:, None, :] / total[:, None, None]).mean(0)
            up_w = seen_words - np.bincount(sequences.ravel(), marginal.ravel(), len(self.weights)) / count
            up_w -= 1e-5 * self.weights
            up_m = seen_moves - mean_moves - 1e-5 * self.moves
            past_w += up_w ** 2
            past_m += up_m ** 2
            self.weights += rate * up_w / np.sqrt(past_w)
            self.moves += rate * up_m / np.sqrt(past_m)
        return self

    def marginals(self, numbers: list[int]) -> list[tuple[int, float]]:
        """Position and toxic probability of every known word."""
        places = [i for i, number in enumerate(numbers) if number]
        if not places:
            return []
        step = np.exp(self.moves)
        plain = step * [1, math.exp(self.weights[0])]
        roots, vectors = np.linalg.eig(plain)
        inverse, top = np.linalg.inv(vectors), np.abs(roots).max()
        run = lambda words: ((vectors * (roots / top) ** words) @ inverse).real
        gaps = [b - a - 1 for a, b in zip([-1, *places], [*places, len(numbers)])]
        arrive = [run(gap) @ (step * [1, math.exp(self.weights[numbers[at]])]) for gap, at in zip(gaps, places)]
        ahead, state = [], np.array([1.0, 0.0])
        for matrix in arrive:
            state = state @ matrix
            state /= state.sum()
            ahead.append(state)
        behind, state = [], run(gaps[-1]) @ step[:, PLAIN]
        for matrix in reversed(arrive):
            behind.append(state)
            state = matrix @ state
            state /= state.sum()
        both = [a * b for a, b in zip(ahead, reversed(behind))]
        return [(at, float(p[TOXIC] / p.sum())) for at, p in zip(places, both)]

    def judge(self, text: bytes):
        """Chance that any word is toxic, and the character spans of the words that likely are."""
        found = self.marginals(self.numbers(text))
        toxic = {at for at, chance in found if chance >= 0.5}
        spans = []
        if toxic:
            for at, word in enumerate(re.finditer(rb"\S+", fold(text))):
                if at in toxic:
                    start = len(text[:word.start()].decode(errors="replace"))
                    spans.append((start, start + len(word[0].decode(errors="replace"))))
        return 1 - math.prod(1 - chance for _, chance in found), spans


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out=None,
                 per_class: int = SAMPLE_PER_CLASS) -> ToxicityField:
    """Learn from at most ``per_class`` labelled documents of each label."""
    sample = labelled_sample(docs, labels, "toxic", F.lit(False) if held_out is None else held_out, per_class)
    field = ToxicityField(toxic_words(sample))
    windows = per_text(field.windows, "array<array<int>>")(F.col("text"))
    rows = sample.select("label", F.explode(windows).alias("window")).groupBy("label", "window").count().collect()
    # Equal windows teach the same; they count by the logarithm of how often they occur.
    rows = [row for row in sorted(rows, key=str) for _ in range(row["count"].bit_length())]
    sequences = np.array([row["window"] for row in rows], int).reshape(-1, 2 * REACH + 1)
    toxic = np.array([row["label"] for row in rows], int).reshape(-1, 1)
    return field.fit(sequences, (sequences > 0) * toxic)


def toxicity(field: ToxicityField, text: str = "text"):
    """A struct column ``score, spans``; null and empty texts have no toxic words and score 0."""
    return per_text(field.judge, "struct<score:double, spans:array<struct<start:int, end:int>>>")(F.col(text))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned outside the held-out fifth."""
    docs, held_out = table(spark, data_dir, "documents"), held_fold(5, 0)
    field = fit_toxicity(docs, table(spark, data_dir, "labels"), held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity(field).alias("t"))
    return found.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.spans")
