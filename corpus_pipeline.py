"""Five-stage pipeline that turns a raw corpus into a training mix.

Each stage takes the Spark session, all documents retained by the previous stage, and the data
directory (see :mod:`feedlake.llm.queries`). Every stage except the last returns its input columns,
including extra columns of any name. Each row is treated as a document regardless of its id, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from feedlake.functions.text import quoted
from feedlake.llm.decontamination import find_leaks
from feedlake.llm.documents import read_texts
from feedlake.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_models,
)
from feedlake.llm.mixing import round_robin_weights, mix_sources, prose_ratio
from feedlake.llm.queries import MIX_BUDGET, SOURCE_WEIGHTS
from feedlake.llm.simhash import drop_near_duplicates
from feedlake.llm.suffix_dedup import remove_duplicate_substrings
from feedlake.scaling.scratch import ScratchDir
from feedlake.sources.dataset import Dataset

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled corpus language.

    Language models are trained on the documents in ``sf_dir``, so an input label may be null.
    """
    models = train_language_models(read_texts(spark, sf_dir))
    predictions = identify_languages(_pack_unused_columns(docs, "text"), models)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _restore_columns(predictions.filter(is_known), docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per SimHash cluster.

    Texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and recompute ``n_chars``.

    Documents left blank by the removal are dropped. Documents without such a substring, including
    those with null or empty text, are unchanged.
    """
    length_update = (
        {"n_chars": length("kept_text")} if "n_chars" in docs.columns else {}
    )
    deduped = remove_duplicate_substrings(
        _pack_unused_columns(docs, "doc_id", "text", *length_update), min_bytes=200
    )
    is_unchanged = size("spans") == 0
    updates = {
        name: when(is_unchanged, col(name)).otherwise(value)
        for name, value in {"text": col("kept_text"), **length_update}.items()
    }
    filtered = deduped.filter(is_unchanged | col("kept_text").rlike(r"\S"))
    return _restore_columns(filtered.withColumns(updates), docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    benchmark = Dataset(spark, sf_dir).read("benchmark")
    flagged = find_leaks(_pack_unused_columns(docs, "doc_id", "text"), benchmark)
    return _restore_columns(flagged.filter(size("leaks") == 0), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight, returning one row per document and ``epoch`` that includes it.

    Any existing ``epoch`` column is replaced. A null source is treated as a separate source, and
    a null text counts as zero words.
    """
    mixed = mix_sources(
        _pack_unused_columns(docs, "doc_id", "text", "source"),
        round_robin_weights(SOURCE_WEIGHTS),
        budget=MIX_BUDGET,
        quality=prose_ratio(),
    )
    return _restore_columns(mixed, docs.drop("epoch"), "epoch")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output for the next."""
    docs = read_texts(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        output_dir = ScratchDir(spark, name)
        docs = output_dir.keep_and_release(stage(spark, docs, sf_dir))
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = output_dir
    return docs


def _pack_unused_columns(docs: DataFrame, *used_cols: str) -> DataFrame:
    """Pack unused columns into a struct so that an operator's output cannot overwrite them."""
    unused_cols = [quoted(name) for name in docs.columns if name not in used_cols]
    return docs.select(*used_cols, struct(*unused_cols).alias("others"))


def _restore_columns(df: DataFrame, docs: DataFrame, *added_cols: str) -> DataFrame:
    """Invert :func:`_pack_unused_columns`, dropping operator output other than ``added_cols``."""
    packed_cols = df.schema["others"].dataType.names
    original_cols = [
        f"others.{quoted(name)}" if name in packed_cols else name
        for name in docs.columns
    ]
    return df.select(*original_cols, *added_cols)
