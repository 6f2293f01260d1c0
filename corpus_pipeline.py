"""Prepare a corpus for language-model training: filter, deduplicate, decontaminate and mix documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickpulse.llm import decontamination, line_dedup, quality_model, simhash, source_mix
from tickpulse.llm.texts import table
from tickpulse.session import fresh_folder


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_model.well_formed(docs, table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that many documents share in one of them."""
    return line_dedup.deduplicated(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages cover too far."""
    return decontamination.decontaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some twice, so that sources meet their target weights."""
    return source_mix.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_well_formed),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read back for the next."""
    folder = fresh_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        kept = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
