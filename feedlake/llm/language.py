"""Language identification: predict the language whose model encodes a text in the fewest bits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, isnotnull, octet_length

from feedlake.functions.constants import inline_table
from feedlake.llm import ppm
from feedlake.llm.arrays import run_offsets
from feedlake.llm.documents import deterministic_uniform
from feedlake.llm.tasks import Batches, map_batches, map_texts, iter_text_chunks

UNDETERMINED = "und"
#: Limit on distinct labels. Exceeding it suggests the wrong column; it also bounds the model size.
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModels:
    """One static PPM context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ppm.ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for text_idx, grams in ppm.iter_text_grams(texts, self.order):
            inverse, unique_grams = pd.factorize(grams, size_hint=2**15)
            run_starts = run_offsets(text_idx)[:-1]
            for lang_idx, tree in enumerate(self.trees.values()):
                lengths = tree.code_lengths(unique_grams)[inverse]
                bits[text_idx[run_starts], lang_idx] += np.add.reduceat(
                    lengths, run_starts
                )
        return bits

    def identify(self, texts: pa.Array) -> dict[str, object]:
        """Return the most likely language of each text and its probability."""
        best = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.trees and has_letter.true_count:
            rows = pc.indices_nonzero(has_letter).to_numpy()
            texts = texts.filter(has_letter)
            bits = self.code_lengths(texts)
            uniform_bits = (pc.binary_length(texts).to_numpy() + 1) * np.log2(
                ppm.ALPHABET_SIZE
            )
            candidate_bits = np.column_stack([bits, uniform_bits])
            odds = np.exp2(candidate_bits.min(axis=1, keepdims=True) - candidate_bits)
            best[rows] = bits.argmin(axis=1)
            score[rows] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return {
            "lang_pred": pa.array([*self.trees, UNDETERMINED]).take(best),
            "score": score,
        }


def train_language_models(
    labelled: DataFrame, order: int = 3, bytes_per_language: int = 4_000_000
) -> LanguageModels:
    """Train on the ``text`` and ``lang`` columns, using contexts of up to ``order`` bytes.

    To bound the model size, a language with more than ``bytes_per_language`` of text is trained on
    a deterministic sample of whole documents totalling about that size. Rows with a null label or
    null text are ignored; if no rows remain, the result contains no languages.
    """
    ppm.validate_order(order)
    rows = labelled.where(isnotnull("lang") & isnotnull("text")).select(
        col("lang").cast("string"),
        "text",
        deterministic_uniform("doc_id", "text").alias("draw"),
    )
    total_bytes = F.sum(octet_length("text") + 1)
    cutoff = greatest(bytes_per_language / total_bytes, F.min("draw"))
    languages = sorted(
        rows.groupBy("lang").agg(cutoff).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds over {MAX_LANGUAGES} different values")

    def count_grams(batches: Batches) -> Batches:
        for docs in iter_text_chunks(batches):
            for lang in docs["lang"].unique():
                texts = docs["text"].filter(pc.equal(docs["lang"], lang))
                for _, grams in ppm.iter_text_grams(texts, order):
                    grams, counts = np.unique(grams, return_counts=True)
                    labels = pa.repeat(lang, len(grams))
                    yield pa.record_batch(
                        {"lang": labels, "gram": grams, "count": counts}
                    )

    cutoffs = inline_table(
        labelled.sparkSession, languages, "lang string, cutoff double"
    )
    sample = (
        rows.join(broadcast(cutoffs), "lang")
        .where("draw <= cutoff")
        .select("lang", "text")
    )
    partial_counts = map_batches(
        sample, count_grams, "lang string, gram long, count long"
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang, _ in languages:
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        grams, gram_counts = (
            lang_counts["gram"].to_numpy(),
            lang_counts["count"].to_numpy(),
        )
        trees[lang] = ppm.ContextTree.from_grams(order, grams, gram_counts)
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, based only on each document's full text.

    Probabilities are normalised over all languages plus a uniform random-byte baseline, so a text
    that no model can compress, such as one in an unknown script, scores near 0. Ties go to the
    first language by name. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if no language was trained. Requires no shuffle. See :mod:`feedlake.llm` for the
    common rules.
    """
    models_bc = docs.sparkSession.sparkContext.broadcast(models)
    return map_texts(
        docs,
        lambda texts: models_bc.value.identify(texts),
        "lang_pred string, score double",
    )
