"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``; every result is written as Parquet and
read again, so a stage can be repeated alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progress_analytics.llm import decontamination, line_dedup, packing, quality_rules, simhash_dedup
from progress_analytics.llm.tokenizing import default_tokenizer
from progress_analytics.plans.checkpoints import write_through


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_columns(stage: Stage) -> Stage:
    """``stage`` for documents with further columns, whose names may be those of its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = {name: f"other_{i}" for i, name in enumerate(docs.columns) if name not in DOCUMENT}
        back = {plain: name for name, plain in others.items()}
        return stage(spark, docs.withColumnsRenamed(others), folder).withColumnsRenamed(back)

    return run_stage


@keeping_columns
def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that does."""
    return quality_rules.assess(docs).where("kept").select(docs.columns)


@keeping_columns
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that repeat an earlier line of the corpus."""
    cleaned = line_dedup.without_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@keeping_columns
def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return simhash_dedup.keep_first_of_group(docs).select(docs.columns)


@keeping_columns
def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a test item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.with_matches(docs, items).where(F.size("matches") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 1024 tokens."""
    return packing.pack(packing.cut_into_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir))
    return docs
