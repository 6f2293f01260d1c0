"""Quality rules whose thresholds adapt to each language and source.

Every language and source gets mergeable quantile sketches of its documents'
statistics.  A document fails where it lies far outside its own group, so a
source with many tables or symbols is judged by its own habits.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.texts import per_text, table

_SPACE = b" \t\n\r\x0b\f"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_STATS = "struct<n_words:long, word_chars:long, n_symbols:long, n_dup_lines:long, n_repeat_words:long>"

#: Statistic, its value for a document, and the least distance from the median that counts as far.
RULES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.05),
    "dup_line_share": ("n_dup_lines / greatest(n_words, 1)", 0.05),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.10),
    "word_length": ("word_chars / greatest(n_words, 1)", 4.0),
}


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def text_stats(text: bytes):
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.translate(None, _SPACE)]
    return (len(words), len(text.translate(None, _SPACE + _CONTINUATION)),
            len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def adaptive_bounds(measured: DataFrame, spread: float = 6.0, weight: int = 100) -> DataFrame:
    """Upper bounds per ``lang`` and ``source``: the median plus ``spread`` quartile distances.

    Small groups say little, so the bound of a group counts as much as its
    documents, and that of its language as much as ``weight`` of them.  The language
    leans on all documents in the same way.  No group size makes a bound jump.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.col(rule)).alias(rule) for rule in RULES))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(F.col(rule)).alias(rule) for rule in RULES)]
    own, lang = sketches.alias("own"), sketches.groupBy("lang").agg(*merged).alias("lang")
    whole = sketches.agg(*merged).first()  # one sketch of bounded size for each rule

    def bound(rule: str, floor: float):
        def of(sketch):
            low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
            return middle + F.greatest(spread * (high - low), F.lit(floor))

        mixed = of(F.lit(whole[rule]).cast("binary"))
        for group in ("lang", "own"):
            size = F.col(f"{group}.n")
            mixed = (size * of(F.col(f"{group}.{rule}")) + weight * mixed) / (size + weight)
        return mixed.alias(f"{rule}_bound")

    return (own.join(lang, F.col("own.lang").eqNullSafe(F.col("lang.lang")))
            .select("own.lang", "own.source", *(bound(rule, floor) for rule, (_, floor) in RULES.items())))


def quality_verdicts(docs: DataFrame, text: str = "text", **bounds) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed`` and ``kept`` for every row of ``docs``.

    Null and empty texts have no words and fail.  Null languages and sources
    form groups of their own.
    """
    stats = docs.select("doc_id", "lang", "source", per_text(text_stats, _STATS)(F.col(text)).alias("s"))
    base_failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    measured = (stats.select("doc_id", "lang", "source", "s.*")
                .withColumn("base_failed", base_failed)
                .withColumns({rule: F.expr(value) for rule, (value, _) in RULES.items()})
                .checkpoint())
    limits = adaptive_bounds(measured.where("not base_failed"), **bounds).alias("b")
    fits = F.lit(True)
    for rule in RULES:
        fits &= F.coalesce(F.col(f"m.{rule}") <= F.col(f"b.{rule}_bound"), F.lit(True))
    same_group = F.col("m.lang").eqNullSafe(F.col("b.lang")) & F.col("m.source").eqNullSafe(F.col("b.source"))
    return measured.alias("m").join(limits, same_group, "left").select(
        "m.*", (~F.col("m.base_failed") & fits).alias("kept"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the adaptive rules keep it."""
    return quality_verdicts(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
