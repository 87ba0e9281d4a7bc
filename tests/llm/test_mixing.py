"""Test source mixing: per-source targets, epochs and weighted sampling."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from feedlake.llm.mixing import (
    round_robin_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
    prose_ratio,
)
from feedlake.llm.queries import source_mix
from feedlake.scaling.scratch import materialize
from feedlake.session import session_settings
from tests.helpers import to_multiset, get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def compute_expected_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, targets = dict(zip(names, cycle((3, 1, 2)))), {}
    while True:
        budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name in allocations
            if allocations[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_valid_mixture(rows: list[tuple]) -> None:
    """Check (source, text, size, source size, target, sampled words) rows against expected targets."""
    docs_by_source = defaultdict(list)
    for source, text, size, *metrics in rows:
        assert size == len(corpus.plain_words(text))
        docs_by_source[source].append((size, *metrics))
    sizes = {name: sum(doc[0] for doc in docs) for name, docs in docs_by_source.items()}
    for name, expected_target in compute_expected_targets(sizes).items():
        docs, epochs = docs_by_source[name], expected_target // max(sizes[name], 1)
        assert abs(sum(doc[3] for doc in docs) - expected_target) <= max(docs)[0] / 2
        for size, source_size, target, sampled_words in docs:
            assert (source_size, target) == (
                sizes[name],
                pytest.approx(float(expected_target)),
            )
            assert sampled_words in (epochs * size, min(epochs + 1, 2) * size)


def test_source_mix_query_meets_all_targets(spark, sample_dir):
    docs = {
        doc["doc_id"]: (doc["source"], doc["text"])
        for doc in corpus.read_sample_table(sample_dir)
    }
    rows = source_mix(spark, sample_dir).collect()
    assert len(rows) == len(docs)
    assert_valid_mixture([(*docs[row.doc_id], *row[1:]) for row in rows])


def test_plan_is_independent_of_partitioning_with_skew_and_edge_cases(
    spark, as_if_huge
):
    sources = ["hot"] * 12 + ["", "Z", "é", "\N{REPLACEMENT CHARACTER}", "🙂", None]
    rows = [
        (n, generate_text(n, n % 30), sources[n % len(sources)]) for n in range(400)
    ]
    rows += [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (-1, None, "wordless"),
        (-6, "one id", "hot"),
    ]
    rows += [(500, generate_text(500, 100_000), "hot")]
    plans = [
        plan_mix(
            corpus.with_conflicting_columns(
                documents(spark, rows, "source", parts=num_partitions)
            ),
            round_robin_weights((3, 1, 2)),
            budget=1.5,
            quality=prose_ratio(),
        ).collect()
        for num_partitions in (1, 5)
    ]
    assert to_multiset(plans[0]) == to_multiset(plans[1]) and len(plans[0]) == len(rows)
    corpus.assert_columns_preserved(plans[0], "size", "target")
    assert_valid_mixture(
        [
            (r.source, r.text, r.size, r.source_size, r.target, r.size * r.repeats)
            for r in plans[0]
        ]
    )


def test_partial_epoch_sampling_is_weighted_by_quality(spark):
    qualities = ["4", "1", None, "NaN", "-1"]
    rows = [(n, "word", "web", qualities[n % 5]) for n in range(20_000)] + [
        (-1, "x", "other", "1")
    ]
    docs = documents(spark, rows, "source", "grade")
    mixed_df = mix_sources(
        docs, fixed_weights({"web": 1}), budget=1.025, quality=col("grade")
    )
    sample_counts = to_multiset(mixed_df, "epoch", "source", "grade")
    assert [sample_counts.pop((0, "web", grade)) for grade in qualities] == [4000] * 5
    assert sample_counts.keys() == {(1, "web", "4"), (1, "web", "1")}
    assert 3 < sample_counts[1, "web", "4"] / sample_counts[1, "web", "1"] < 5


def test_mix_matches_plan_without_shuffling_text(spark):
    rows = [(n, generate_text(n, 1 + n % 7), "abc"[n % 3]) for n in range(3000)]
    docs = materialize(documents(spark, rows, "source"))
    weights = round_robin_weights((3, 1, 2))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        mixed_df = mix_sources(docs, weights, budget=1.2)
        assert "hashpartitioning" not in get_physical_plan(mixed_df)
        sample_counts = to_multiset(mixed_df, "doc_id", "epoch")
    plan = plan_mix(docs, weights, budget=1.2).collect()
    assert sample_counts == to_multiset(
        [(row.doc_id, epoch) for row in plan for epoch in range(row.repeats)]
    )


def test_handles_empty_input(spark):
    assert (
        mix_sources(documents(spark, [], "source"), round_robin_weights([1])).collect()
        == []
    )
