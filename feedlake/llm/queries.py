"""Run each corpus operator with production settings on a directory of Parquet tables.

``documents.parquet``
    ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
``pages.parquet``
    ``page_id``, ``url`` and ``html``
``benchmark.parquet``
    ``item_id`` and ``text``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from feedlake.llm.decontamination import find_leaks
from feedlake.llm.documents import read_texts
from feedlake.llm.language import identify_languages, train_language_models
from feedlake.llm.licenses import scan_licenses
from feedlake.llm.lm_scoring import score_documents, train_model
from feedlake.llm.mixing import round_robin_weights, plan_mix, prose_ratio
from feedlake.llm.simhash import group_near_duplicates
from feedlake.llm.suffix_dedup import remove_duplicate_substrings
from feedlake.llm.token_counts import count_tokens
from feedlake.llm.warc import WarcArchive
from feedlake.sources.dataset import Dataset

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the labelled data."""
    docs = read_texts(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    models = train_language_models(docs.filter("NOT held_out"))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, deduplicating payloads, and read back its contents."""
    archive = WarcArchive(spark, Dataset(spark, data_dir).new_location("warc"))
    archive.write(read_texts(spark, data_dir, "pages"))
    return archive.contents().drop("record_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    weights = round_robin_weights(SOURCE_WEIGHTS)
    plan = plan_mix(
        read_texts(spark, data_dir), weights, MIX_BUDGET, quality=prose_ratio()
    )
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", sampled_words)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licences; the score is the highest coverage."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    coverage = array_max(concat("phrases.coverage", "notices.coverage"))
    return scan_licenses(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        coalesce(coverage, lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level model trained on four fifths of the corpus."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    docs = docs.withColumn("held_out", _in_fold(1, of=5))
    return score_documents(docs, train_model(docs.filter("NOT held_out"))).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    return count_tokens(read_texts(spark, data_dir), TOKENIZER).select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the item count and maximum overlaps."""
    benchmark = Dataset(spark, data_dir).read("benchmark")
    overlaps = [
        coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
        for name in ("question_overlap", "answer_overlap")
    ]
    return find_leaks(read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        *overlaps,
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of 200 bytes or more and return per-document statistics."""
    return remove_duplicate_substrings(
        read_texts(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _n_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
