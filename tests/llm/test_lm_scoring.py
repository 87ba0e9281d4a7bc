"""Test document scores against the reference PPM model and a unigram baseline."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest

from feedlake.llm.lm_scoring import score_documents, train_model
from feedlake.llm.queries import language_model_scores
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, plain_words, generate_text
from tests.llm.exact_ppm import ReferencePpm


def assert_scores(
    scored_texts: list[tuple], train_texts: list[str | None], order: int
) -> None:
    reference_model = ReferencePpm(
        (b" ".join(plain_words(text)) for text in train_texts), order
    )
    counts = Counter(
        token for text in train_texts for token in [*plain_words(text), None]
    )
    total = counts.total()
    for text, row in scored_texts:
        frequencies = [counts[token] for token in [*plain_words(text), None]]
        unigram_score = sum(
            math.log10((n + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for n in frequencies
        )
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert (row.train_tokens, row.base_score) == (
            total,
            pytest.approx(unigram_score, rel=1e-9),
        )
        bits = reference_model.bits(b" ".join(plain_words(text)))
        assert row.score == pytest.approx(-bits * math.log10(2), rel=1e-9)


@pytest.mark.parametrize(("order", "frequent"), [(5, 100), (2, 0)])
def test_scores_are_exact_regardless_of_broadcast_size(
    spark, as_if_huge, order, frequent
):
    train_rows = [
        (n, generate_text(n, 80).title()) for n in range(30)
    ] + EDGE_CASE_ROWS[:7]
    rows = (
        train_rows[:5]
        + EDGE_CASE_ROWS
        + [(50, generate_text(50, 300, "bb")), (51, generate_text(51, 300))] * 2
    )
    model = train_model(
        corpus.with_conflicting_columns(documents(spark, train_rows)), order
    )
    scored_rows = score_documents(
        corpus.with_conflicting_columns(documents(spark, rows)), model, frequent
    ).collect()
    corpus.assert_columns_preserved(scored_rows, "score")
    assert Counter(row[:2] for row in scored_rows) == Counter(rows)
    assert_scores(
        [(row.text, row) for row in scored_rows],
        [text for _, text in train_rows],
        order,
    )


def test_query_trains_on_80_percent_split(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {doc["doc_id"]: doc["text"] for doc in corpus.read_sample_table(data_dir)}
    rows = language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in rows
    )
    train_texts = [texts[row.doc_id] for row in rows if not row.held_out]
    assert_scores([(texts[row.doc_id], row) for row in rows[::4]], train_texts, order=5)


def test_handles_empty_inputs_and_long_text(spark):
    empty_df = documents(spark, [])
    model = train_model(empty_df)
    assert score_documents(empty_df, model).collect() == []
    row = (
        score_documents(documents(spark, [(1, "ab " * 10**6)]), model)
        .drop("text")
        .first()
    )
    assert row == (1, 10**6 + 1, 0, 0, 0.0, pytest.approx(-3e6 * math.log10(257)))
