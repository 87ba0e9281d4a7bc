"""Test SimHash near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from feedlake.llm import simhash as anchor_join
from feedlake.llm.queries import near_duplicates
from feedlake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
)
from feedlake.scaling.scratch import materialize
from feedlake.session import session_settings
from tests.helpers import get_max_partition_fraction, logged_events, sum_task_metric
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def simhash(text: str | None) -> int:
    words = corpus.plain_words(text)
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
    return component_by_node


def cluster_near_duplicates(
    fingerprints: Iterable[int], max_distance: int = 2
) -> dict[int, frozenset]:
    fingerprints = set(fingerprints)
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )
    return components(fingerprints, edges)


def compute_expected_clusters(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    clusters = cluster_near_duplicates(value for _, value in doc_fingerprints)
    pairs_with_id = sorted(
        (pair for pair in doc_fingerprints if pair[0] is not None), reverse=True
    )
    min_id_by_cluster = {clusters[value]: doc_id for doc_id, value in pairs_with_id}
    return Counter(
        (doc_id, value, min_id_by_cluster.get(clusters[value]))
        for doc_id, value in doc_fingerprints
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_anchor_join_components_match_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 2**63, 2**64 - 1, 3}
    for _ in range(80):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(value)
    table = pa.table(
        {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
    )
    simulated_count = 10**7 if distance == 2 else len(fingerprints)
    edges = build_fingerprint_edges(
        spark.createDataFrame(table), simulated_count, distance
    ).collect()
    assert all(high > low for high, low in edges)
    unsigned_edges = [(high % 2**64, low % 2**64) for high, low in edges]
    assert components(fingerprints, unsigned_edges) == cluster_near_duplicates(
        fingerprints, distance
    )


def test_splitting_skewed_bucket_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(anchor_join, "_VISITS_PER_ZONE", 300)
    rng = random.Random(0)
    fingerprints = sorted({rng.getrandbits(15) << 20 for _ in range(400)})
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    skewed_buckets = anchor_join._find_skewed_buckets(
        fingerprints_df, radius=3, zone_bits=8
    )
    bucket_ids, _ = anchor_join._anchors(3, 8).places_to_visit(
        np.array(fingerprints), skewed_buckets
    )
    assert max(Counter(bucket_ids[bucket_ids % 2**8 == 0]).values()) < 0.75 * len(
        fingerprints
    )
    edges = build_fingerprint_edges(fingerprints_df, len(fingerprints)).collect()
    assert components(fingerprints, edges) == cluster_near_duplicates(fingerprints)


def test_clusters_near_duplicates_long_text_and_edge_cases(spark, as_if_huge):
    rows = [
        (n, f"{generate_text(n % 3, 900)} {generate_text(n, n // 6)}")
        for n in range(45)
    ]
    rows += [
        (50, generate_text(0, 900).upper()),
        (51, generate_text("long", 70_000)),
        (52, "a tie of four"),
    ]
    results = group_near_duplicates(
        corpus.with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    ).collect()
    corpus.assert_columns_preserved(results, "fingerprint")
    clusters = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
    )
    assert clusters == compute_expected_clusters(rows + EDGE_CASE_ROWS)


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [(None, "one id"), (None, "a text without an id"), *EDGE_CASE_ROWS]
    deduplicated_rows = drop_near_duplicates(
        corpus.with_conflicting_columns(documents(spark, rows))
    ).collect()
    corpus.assert_columns_preserved(deduplicated_rows)
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [-3, -4, -5, -6, -6, None, 2**63 - 1]
    )


def test_shuffles_only_duplicate_texts(spark, as_if_huge, tmp_path):
    docs = materialize(
        documents(spark, [(n, generate_text(n % 200, 50)) for n in range(205)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    with logged_events(spark, tmp_path) as events:
        assert sorted(row.doc_id for row in deduplicated_df.collect()) == [*range(200)]
    assert (
        sum_task_metric(events, "Shuffle Write Metrics", "Shuffle Records Written")
        <= 4 * 5
    )


def test_heavily_duplicated_row_does_not_cause_partition_skew(spark, as_if_huge):
    docs = documents(
        spark,
        [(n, generate_text(n, 9)) for n in range(300)] + [(-1, "said often")] * 900,
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    docs = materialize(docs.repartition(24))
    with session_settings(spark, shuffle_conf):
        assert get_max_partition_fraction(group_near_duplicates(docs)) < 0.5
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [
        *range(-1, 300)
    ]


def test_near_duplicates_query_on_sample_data(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in corpus.read_sample_table(sample_dir)
    ]
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in compute_expected_clusters(rows)
    ]
    assert sorted(near_duplicates(spark, sample_dir).collect()) == sorted(expected)


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
