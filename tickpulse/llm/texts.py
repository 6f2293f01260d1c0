"""Whole texts as UTF-8 bytes inside Spark tasks, and the two word rules used on them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
_FOLD = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())

_SPACE = re.compile(rb"\s")


def fold(text: bytes) -> bytes:
    """A-Z lower-cased; every other ASCII character that is no digit is a space. Places stay the same."""
    return text.translate(_FOLD)


def folded_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return fold(text).split()


def pieces(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The text in pieces of about ``size`` bytes, cut at white space, so that no word is broken.

    The words of a very long text need never be held all at once.
    """
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, from their hashes."""
    runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for place in range(length):
        runs = runs * _STEP + words[place:place + len(runs)]
    runs = (runs ^ (runs >> np.uint64(32))) * _MIX
    return runs ^ (runs >> np.uint64(32))


def per_text(compute: Callable[[bytes], object], returns: str):
    """A column function applying ``compute`` to each whole text; a null text counts as empty.

    Struct results are tuples in field order. Texts reach Python in Arrow
    batches bounded by bytes, and one text at a time is held as an object.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def run(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary())
        return pa.array([compute(text.as_py() or b"") for text in raw], type=arrow_type)

    return F.arrow_udf(run, returns)


def word_count(text: str = "text"):
    """Number of white-space separated words of a text column."""
    return per_text(lambda value: len(value.split()), "long")(F.col(text))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_fold(folds: int, held: int, doc_id: str = "doc_id"):
    """True for rows whose id falls in the fold kept away from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == held, F.lit(False))
