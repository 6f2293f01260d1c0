"""Language identification by compression.

Each language has a dictionary of sample text.  A text is compressed once with
every dictionary; the language whose dictionary gives the smallest size
explains it best.  A narrow margin means no language stands out.
"""

from __future__ import annotations

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickpulse.llm.texts import folded_words, held_fold, per_text, table

#: Sample text per language: so many documents at most, so many characters from anywhere in each.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARACTERS = 600
GROUPS = 64
#: Texts are compressed in blocks of so many bytes, so that the dictionary counts throughout a long text.
BLOCK = 4_096
MARGIN = 0.02
UNKNOWN = "und"


def language_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS,
                     characters: int = SAMPLE_CHARACTERS) -> dict[str, bytes]:
    """Sample text for each language, from different texts picked by their hash.

    Copies of a text count once.  Only hashes are ranked, in groups before they are
    ranked together, so that no task sees all those of a large language; the texts
    picked are then read again.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", "text", F.xxhash64("text").alias("order"))
    picked = known.select("lang", "order").distinct()
    for group in (["lang", F.pmod("order", F.lit(GROUPS))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("order"))
        picked = picked.withColumn("rank", rank).where(F.col("rank") <= documents).drop("rank")
    rows = (known.join(F.broadcast(picked), ["lang", "order"])
            .groupBy("lang", "order").agg(F.min(excerpt(characters)).alias("text"))
            .groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text")).collect())
    common = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    return {row["lang"]: letters(row["text"].encode())
            for row in sorted(rows, key=lambda row: (-common[row["lang"]], row["lang"]))}


def excerpt(characters: int) -> Column:
    """So many characters from a place anywhere in ``text``, chosen by the text's hash."""
    places = F.greatest(F.length("text") - characters, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(F.lit("place"), "text"), places) + 1
    return F.col("text").substr(start.cast("int"), F.lit(characters))


def letters(text: bytes) -> bytes:
    """Lower-case words with single spaces, so that case and symbols say nothing about the language."""
    return b" ".join(folded_words(text.decode(errors="replace").lower().encode()))


class CompressionClassifier:
    """One compressor per language; built on first use in each task, as compressors cannot be sent."""

    def __init__(self, samples: dict[str, bytes], level: int = 6):
        self.samples, self.level, self.compressors = samples, level, None

    def __getstate__(self):
        return {**self.__dict__, "compressors": None}

    def sizes(self, text: bytes) -> dict[str, int]:
        if self.compressors is None:
            self.compressors = {}
            for lang, sample in self.samples.items():
                sample = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                sample.precompute_compress(level=self.level)
                self.compressors[lang] = zstandard.ZstdCompressor(
                    level=self.level, dict_data=sample, write_content_size=False)
        parts = [text[at:at + BLOCK] for at in range(0, len(text), BLOCK)]
        return {lang: sum(len(one.compress(part)) for part in parts) for lang, one in self.compressors.items()}

    def classify(self, text: bytes) -> tuple[str, float]:
        """The language with the smallest size and the share by which it wins.

        A tie goes to the language with more documents, with margin 0.
        """
        if not self.samples or not any(map(str.isalpha, text.decode(errors="replace"))):
            return UNKNOWN, 0.0
        sizes = self.sizes(letters(text))
        best, *others = sorted(sizes, key=sizes.__getitem__)
        return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0


def language_of(samples: dict[str, bytes], text: str = "text"):
    """A struct column ``lang, margin``; null texts and texts without a letter are ``und``."""
    return per_text(CompressionClassifier(samples).classify, "struct<lang:string, margin:double>")(F.col(text))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out quarter.

    ``accepted`` is false where the margin is too narrow to rely on.
    """
    docs, held_out = table(spark, data_dir, "documents"), held_fold(4, 2)
    samples = language_samples(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(samples).alias("l"))
    return found.select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"),
        F.least(F.col("l.margin") / (2 * MARGIN), F.lit(1.0)).alias("score"),
        (F.col("l.margin") >= MARGIN).alias("accepted"))
