"""Named queries over a folder of tables: documents, benchmark, conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progress_analytics.llm import (
    context_tree,
    decontamination,
    filter_audit,
    language_id,
    line_dedup,
    packing,
    quality_rules,
    simhash_dedup,
    source_mixing,
    token_counts,
    token_files,
)
from progress_analytics.llm.tokenizing import default_tokenizer
from progress_analytics.plans.checkpoints import new_table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _held_out(parts: int, part: int) -> F.Column:
    """True for documents that a model must not learn from, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a context-tree-weighting byte model."""
    return context_tree.score_texts(_documents(spark, folder), ~_held_out(7, 2))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, last_word) of test items found in documents."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.with_matches(_documents(spark, folder), items, keep=["doc_id"])
    return found.select("doc_id", F.inline("matches"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and lists each document's place in them."""
    path = new_table_path(spark)
    token_files.write_token_files(_documents(spark, folder), path, default_tokenizer())
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces packed into sequences of 1024 tokens."""
    return packing.pack(packing.cut_into_pieces(_documents(spark, folder), default_tokenizer()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = _held_out(3, 1)
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, up to a few edits."""
    cleaned = line_dedup.without_repeated_lines(_documents(spark, folder))
    return cleaned.select("doc_id", "n_removed_lines", "text")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    groups = simhash_dedup.near_duplicates(_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def field_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that the source, language and text of each document take when rendered together."""
    rendered = token_counts.render_fields(_documents(spark, folder), ["source", "lang", "text"], ["doc_id"])
    return token_counts.count_by_section(rendered, default_tokenizer(), ["doc_id"])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it and its host pass the quality rules."""
    return quality_rules.assess(_documents(spark, folder), keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_rate",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Copies that a mix of all sources, weighted 5, 2, 1 in turn, takes of every document."""
    sized = _documents(spark, folder).select("doc_id", "source", source_mixing.count_words("text").alias("size"))
    mixed = source_mixing.mix_sources(sized, source_weights=(5, 2, 1), max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove at each step of every order of applying them, per language.

    A fails texts under 200 words, B those of which under half the words are
    distinct, C over 3 % capital letters, D certain symbols, E repeats of a text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    rules = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    flags = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    counts = filter_audit.failure_counts(_documents(spark, folder), rules, F.coalesce("lang", F.lit("")), flags)
    return filter_audit.order_effects(counts, "ABCDE", ["good", "toxic"])
