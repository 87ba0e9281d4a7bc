"""Test context trees against the reference PPM model, and language identification on held-out text."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm import ppm
from feedlake.llm.language import identify_languages, train_language_models
from feedlake.llm.queries import document_languages
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.llm.exact_ppm import ReferencePpm

TEXTS = st.lists(
    st.text("ab é\x00", max_size=30).map(str.encode), min_size=1, max_size=6
)


def extract_ngrams(texts: list[bytes], order: int) -> list[np.ndarray]:
    return list(map(np.concatenate, zip(*ppm.iter_text_grams(pa.array(texts), order))))


def build_context_tree(texts: list[bytes], order: int) -> ppm.ContextTree:
    ngram_counts = np.unique(extract_ngrams(texts, order)[1], return_counts=True)
    return ppm.ContextTree.from_grams(order, *ngram_counts)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, generate_text(n, 150, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    invalid_rows = [(None, None, "dd"), (7, "no label", None)]
    return train_language_models(
        documents(spark, rows + invalid_rows, "lang"), bytes_per_language=8000
    )


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(1, ppm.MAX_ORDER))
def test_code_lengths_match_reference_ppm(train_texts, texts, order):
    text_indices, ngrams = extract_ngrams(texts, order)
    bits = np.bincount(
        text_indices, build_context_tree(train_texts, order).code_lengths(ngrams)
    )
    assert bits.tolist() == pytest.approx(
        list(map(ReferencePpm(train_texts, order).bits, texts))
    )


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_probabilities_sum_to_one_in_any_context(train_texts, texts):
    context = extract_ngrams(texts, 3)[1][-1] >> ppm.SYMBOL_BITS << ppm.SYMBOL_BITS
    bits = build_context_tree(train_texts, 3).code_lengths(
        context + np.arange(ppm.ALPHABET_SIZE)
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in corpus.read_sample_table(sample_dir)
    }
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.99
    )


def test_prediction_uses_full_text_and_unknown_scripts_score_low(spark, models):
    long_text = f"{generate_text(1, 150_000, 'aa')} {generate_text(2, 300_000, 'bb')}"
    docs = documents(
        spark,
        [
            (1, long_text),
            (2, generate_text(99, 5, "cc")),
            (3, "これは試験のための文です"),
        ],
    )
    long_row, short_row, unknown_script_row = sorted(
        identify_languages(docs, models).drop("text").collect()
    )
    assert list(models.trees) == list(SYLLABLES)
    assert (long_row.lang_pred, short_row.lang_pred) == ("bb", "cc")
    assert short_row.score > 0.99 and unknown_script_row.score < 0.01


def test_handles_edge_case_rows(spark, models):
    rows = identify_languages(
        corpus.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), models
    ).collect()
    corpus.assert_columns_preserved(rows, "score")
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_breaks_ties_alphabetically(spark):
    docs = documents(
        spark,
        [(1, generate_text(1, 50), "zz"), (2, generate_text(1, 50), "yy")],
        "lang",
    )
    rows = identify_languages(docs, train_language_models(docs)).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("yy", 0.5)] * 2


def test_handles_empty_inputs(spark, models):
    empty_df = documents(spark, [], "lang")
    assert identify_languages(empty_df, models).collect() == []
    predictions_df = identify_languages(
        documents(spark, [(1, "words")]), train_language_models(empty_df)
    )
    assert predictions_df.collect() == [(1, "words", "und", 0.0)]
