"""Test WAND retrieval and benchmark leak detection against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedlake.llm.decontamination import find_leaks
from feedlake.llm.queries import benchmark_leaks
from feedlake.llm.wand import BlockMaxIndex
from tests.helpers import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    documents,
    generate_text,
)


def create_benchmark_items(spark, rows: list[tuple], *extra_columns: str):
    return documents(spark, rows, *extra_columns).withColumnRenamed("doc_id", "item_id")


def compute_expected_leaks(text: str | None, items: list[tuple]) -> list[tuple]:
    padded_text = b" %b " % b" ".join(alphanumeric_words(text))

    def find_covered_positions(words: list[bytes], ngram_size: int) -> set[int]:
        ngram_size = min(ngram_size, len(words))
        spans = (
            range(start, start + ngram_size)
            for start in range(len(words) - ngram_size + 1)
        )
        matched_spans = (
            span
            for span in spans
            if b" %b " % b" ".join(words[span.start : span.stop]) in padded_text
        )
        return {pos for span in matched_spans for pos in span}

    leaks = set()
    for item_id, item_text in items:
        if find_covered_positions(words := alphanumeric_words(item_text), 13):
            answer_start, covered = len(words) - len(
                words
            ) // 3, find_covered_positions(words, 5)
            segments = range(answer_start), range(answer_start, len(words))
            overlaps = [
                len(covered.intersection(segment)) / max(len(segment), 1)
                for segment in segments
            ]
            if max(overlaps) >= 0.5:
                leaks.add((item_id, *overlaps))
    return sorted(leaks)


@pytest.mark.parametrize("threshold", [1, 60, 200, 500, 10**6])
def test_wand_returns_exactly_the_items_meeting_threshold(threshold):
    rng = np.random.default_rng(threshold)
    posting_mask = rng.random((40, 300)) < 1 / np.arange(1, 41)[:, None]
    impacts = posting_mask * rng.geometric(0.03, posting_mask.shape)
    query_terms = (rng.random((200, 40)) < 0.3) & posting_mask.any(axis=1)
    hits = BlockMaxIndex(*impacts.nonzero(), impacts[posting_mask]).search(
        *query_terms.nonzero(), threshold
    )
    assert sorted(zip(*hits)) == sorted(
        zip(*(query_terms @ impacts >= threshold).nonzero())
    )


@pytest.mark.parametrize("index_bytes", [2000, 2**23])
def test_detects_full_partial_and_reformatted_leaks(spark, as_if_huge, index_bytes):
    rng = random.Random(0)
    items = [(n, generate_text(f"item {n}", 6 + 2 * n)) for n in range(25)] + [
        (30, "ka " * 20)
    ]
    rows = []
    for n in range(300):
        words = rng.choice(items)[1].split()
        excerpt = words[rng.choice((0, 0, 5, len(words) // 2)) :][
            : rng.choice((12, 13, 25, 99))
        ]
        if n % 5 == 0:
            excerpt[len(excerpt) // 2] = "changed"
        separator = rng.choice((" ", ",\n", " - "))
        rows.append(
            (
                n,
                f"{generate_text(n, n % 70)} {separator.join(excerpt).title()} {generate_text(-n, n % 3)}",
            )
        )
    rows += [
        (400, f"{generate_text(400, 200_000)} {items[3][1]}"),
        *[(None, items[9][1])] * 2,
        *EDGE_CASE_ROWS,
    ]
    items += [(31, None), (32, "?!"), items[9]]

    docs = corpus.with_conflicting_columns(documents(spark, rows))
    results = find_leaks(
        docs, create_benchmark_items(spark, items), index_bytes=index_bytes
    ).collect()
    corpus.assert_columns_preserved(results, "leaks")
    assert (
        len(results) == len(rows) and 80 < sum(bool(row.leaks) for row in results) < 250
    )
    for row in results:
        assert row.leaks == compute_expected_leaks(row.text, items)


def test_question_and_answer_overlap_are_scored_separately(spark):
    question = generate_text("question", 20)
    answer = generate_text("answer", 30)
    docs = documents(
        spark, [(1, question), (2, answer), (3, f"{question} The answer: {answer}")]
    )
    leaks_df = find_leaks(
        docs,
        create_benchmark_items(spark, [(7, question, answer)], "answer"),
        answer="answer",
    )
    leaks = [row.leaks for row in sorted(leaks_df.collect())]
    assert leaks == [[(7, 1.0, 0.0)], [(7, 0.0, 1.0)], [(7, 1.0, 1.0)]]


def test_single_index_search_uses_one_scan_and_no_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    leaks_df = find_leaks(
        docs, create_benchmark_items(spark, [(1, generate_text("item", 20))])
    )
    plan = get_physical_plan(leaks_df.filter("size(leaks) = 0"))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_benchmark_leaks_query_on_sample_data(spark, sample_dir):
    items = [
        tuple(item.values())
        for item in corpus.read_sample_table(sample_dir, "benchmark")
    ]
    docs = corpus.read_sample_table(sample_dir)
    leak_counts = {
        doc["doc_id"]: len(compute_expected_leaks(doc["text"], items)) for doc in docs
    }
    rows = sorted(row[:3] for row in benchmark_leaks(spark, sample_dir).collect())
    assert rows == sorted(
        (doc_id, count > 0, count) for doc_id, count in leak_counts.items()
    )
    assert any(leak_counts.values())


def test_handles_empty_inputs(spark):
    rows = [(1, "some words")]
    assert (
        find_leaks(documents(spark, []), create_benchmark_items(spark, rows)).collect()
        == []
    )
    assert find_leaks(
        documents(spark, rows), create_benchmark_items(spark, [])
    ).collect() == [(*rows[0], [])]
