"""Test weighted MinHash collision rates against the exact generalised Jaccard similarity."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit

from feedlake.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    compute_term_weights,
)
from tests.helpers import to_multiset, get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

PAIRS = [
    ("a b c d", "c d e f"),
    ("a", "a a"),
    ("a " * 9 + "b", "a " + "b " * 9),
    ("a " * 3000 + "b " * 200, "a " * 2000 + "b " * 700),
    (generate_text(1, 400), f"{generate_text(1, 200)} {generate_text(2, 200)}"),
    ("nothing in", "common here"),
    ("Any ORDER any\tcase", "case any any order"),
]


def test_collision_rate_approximates_weighted_jaccard(spark):
    num_samples = 2048
    docs = documents(spark, list(enumerate(text for pair in PAIRS for text in pair)))
    fingerprints = dict(
        fingerprint_documents(docs, num_samples).drop("doc_id").collect()
    )
    columns = [
        fingerprint_similarity(lit(fingerprints[left]), lit(fingerprints[right]))
        for left, right in PAIRS
    ]
    estimates = spark.range(1).select(array(*columns).alias("all")).first()["all"]
    for pair, estimate in zip(PAIRS, estimates):
        left, right = (Counter(corpus.plain_words(text)) for text in pair)
        exact = (left & right).total() / (left | right).total()
        assert estimate == pytest.approx(
            exact, abs=4 * math.sqrt(exact * (1 - exact) / num_samples)
        )


def test_term_weights_count_every_word_of_long_text(spark):
    text = generate_text("long", 300_000)
    weights = to_multiset(
        compute_term_weights(documents(spark, [(1, text)]), ["doc_id"]), "weight"
    )
    assert weights == Counter((count,) for count in Counter(text.split()).values())


def test_handles_edge_case_rows(spark):
    result_df = fingerprint_documents(
        corpus.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    rows = result_df.collect()
    corpus.assert_columns_preserved(rows, "fingerprint")
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS)
    pairs = {(tuple(corpus.plain_words(row.text)), row.fingerprint) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_handles_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
