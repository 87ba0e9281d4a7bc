"""Test substring deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedlake.llm import suffix_dedup
from feedlake.llm.arrays import buffers
from feedlake.llm.documents import KEY, KEY_BYTES
from feedlake.llm.queries import repeated_strings
from feedlake.llm.suffix_dedup import remove_duplicate_substrings
from feedlake.llm.suffixes import AHEAD, SuffixWindows, multikey_quicksort
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def deduplicate_brute_force(
    texts: list[str | None], min_length: int
) -> list[tuple[bytes, int]]:
    """Return the retained bytes and the number of removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [
            text[start : start + min_length]
            for start in range(len(text) - min_length + 1)
        ]
        for text in encoded
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    results = []
    for text, text_windows in zip(encoded, windows):
        keep_mask = bytearray([1]) * len(text)
        for start, window in enumerate(text_windows):
            if counts[window] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        results.append(
            (
                bytes(compress(text, keep_mask)),
                sum(not keep for keep, _ in groupby(keep_mask)),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], min_length: int, bucket_size: int
) -> None:
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    results = remove_duplicate_substrings(docs, min_length, bucket_size).collect()
    corpus.assert_columns_preserved(results, "spans")
    expected = zip(
        rows, deduplicate_brute_force([text for _, text in rows], min_length)
    )
    actual = ((row[:2], (row.kept_bytes, len(row.spans))) for row in results)
    assert Counter(actual) == Counter(expected)


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3), max_size=60
    )
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    strings = np.repeat(np.array(rows, np.uint8).reshape(-1, 3), 8, axis=1)
    assert strings[multikey_quicksort(strings)].tolist() == sorted(strings.tolist())


def test_suffixes_cover_each_window_once_regardless_of_input_order():
    texts = [
        generate_text(n, num_words)
        for n, num_words in enumerate((25_000, 0, 10, 9000, 40))
    ] + ["-" * 70_000]

    def extract_suffixes(order: list[int]) -> np.ndarray:
        keys = np.repeat(np.array(order, np.uint8)[:, None], KEY_BYTES, axis=1)
        data, offsets = buffers(pa.array(texts).take(order))
        return np.concatenate(list(SuffixWindows(200).suffixes(data, offsets, keys)))

    original = extract_suffixes([0, 1, 2, 3, 4, 5])
    reordered = extract_suffixes([3, 5, 1, 4, 0, 2])
    assert sorted(map(bytes, original)) == sorted(map(bytes, reordered))
    window_counts = np.bincount(
        original["key"][:, 0], original["far"] - original["near"] + 1
    )
    assert window_counts[:5].tolist() == [max(len(text) - 199, 0) for text in texts[:5]]


@pytest.mark.parametrize("bucket_size", [3, 2**15])
def test_handles_shared_passages_duplicates_periodic_text_and_edge_cases(
    spark, as_if_huge, bucket_size
):
    passage = generate_text("shared", 100, "bb")
    rng = random.Random(1)
    texts = [
        f"{generate_text(n, 40)}{passage[rng.randrange(150) : rng.randrange(200, 450)]}{generate_text(-n, 40)}"
        for n in range(1, 60)
    ]
    texts += [generate_text("copy", 120, "cc")] * 9 + [
        "a" * 200,
        "b" * 201,
        "xyz" * 90,
        "c" * 199,
    ]
    texts += [
        "c" * 199,
        generate_text("edge", 90)[:200],
        "#" + generate_text("edge", 90)[:200] + "#",
    ]
    texts += [generate_text("near", 90)[:199] + suffix for suffix in "12"]
    duplicate_rows = [(900, generate_text(900, 70))] * 2 + [
        (None, generate_text(n, 70) + passage) for n in (901, 902)
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *duplicate_rows, *EDGE_CASE_ROWS], 200, bucket_size
    )


@pytest.mark.parametrize(("length", "most_ranges"), [(16, 2**15), (21, 5)])
def test_handles_binary_alphabet_with_small_buckets(
    spark, monkeypatch, length, most_ranges
):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", most_ranges)
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("a\x00", (3, 1), k=rng.randrange(300))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), length, bucket_size=8)


def test_unsplittable_bucket_of_duplicates_is_searched_in_bounded_memory(monkeypatch):
    windows = SuffixWindows(200)
    text = generate_text("copied", 150)
    sort_sizes = []
    keys = (
        np.arange(600 * KEY_BYTES // 4, dtype=np.uint32).view(np.uint8).reshape(600, -1)
    )
    batches = (
        next(windows.suffixes(*buffers(pa.array([text])), key[None])) for key in keys
    )

    def sort_spy(strings: np.ndarray) -> np.ndarray:
        sort_sizes.append(len(strings))
        return multikey_quicksort(strings)

    monkeypatch.setattr("feedlake.llm.suffixes.multikey_quicksort", sort_spy)
    spans = pa.Table.from_batches(
        suffix_dedup._search_bucket(windows, batches, AHEAD, [], room=100)
    )
    coverage = (
        spans.group_by(KEY).aggregate([("start", "min"), ("end", "max")]).drop(KEY)
    )
    assert coverage.to_pylist() == [{"start_min": 0, "end_max": len(text)}] * len(keys)
    assert max(sort_sizes) < 150


def test_oversized_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 2)
    passages = [generate_text(n, 60, "bb") for n in range(4)]
    rng = random.Random(2)
    texts = [
        f"{generate_text(n, 9)}{rng.choice(passages)[rng.randrange(120) :]}{generate_text(-n, 9)}"
        for n in range(1, 120)
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, *["ab" * 300] * 20])), 200, bucket_size=4
    )


def test_removes_duplicates_within_one_long_text(spark):
    prefix = generate_text("long", 30_000)
    assert_matches_brute_force(
        spark, [(1, prefix + "-" * 150_000 + prefix[65_400:65_700] + ".")], 200, 500
    )


def test_drops_partial_utf8_characters_from_output_text(spark):
    shared_text = generate_text("cut", 60)
    rows = remove_duplicate_substrings(
        documents(spark, [(1, f"1{shared_text}é1"), (2, f"2{shared_text}è2")])
    ).collect()
    assert sorted((row.kept_bytes, row.kept_text) for row in rows) == [
        (b"1\xa91", "11"),
        (b"2\xa82", "22"),
    ]


def test_repeated_strings_query_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = corpus.read_sample_table(data_dir)
    expected = []
    for doc, (kept_bytes, num_spans) in zip(
        docs, deduplicate_brute_force([doc["text"] for doc in docs], 200)
    ):
        size = len((doc["text"] or "").encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], size, size - len(kept_bytes), num_spans, digest)
        )
    assert sorted(repeated_strings(spark, data_dir).collect()) == sorted(expected)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
