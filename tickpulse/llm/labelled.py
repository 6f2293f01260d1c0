"""Bounded, class-balanced samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column,
                    per_class: int) -> DataFrame:
    """``text, label`` of at most ``per_class`` documents for each label 0 and 1.

    Documents are picked by a hash of their id, never from the held-out fold;
    unlabelled and null rows are left out.  The picked ids are few by
    construction, so the join sends them to every task.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out)
    picked = [usable.where(F.col(label) == value).select("doc_id", F.lit(value).alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    ids = picked[0].unionAll(picked[1])
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)
    return texts.join(F.broadcast(ids), "doc_id").select("text", "label")
