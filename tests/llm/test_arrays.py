"""Test the array utilities against pure-Python reference implementations."""

from __future__ import annotations

from itertools import batched, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm.arrays import rebatch_by_key
from feedlake.llm.words import ALPHANUMERIC, WHITESPACE_DELIMITED, split_words
from tests.llm.corpus import alphanumeric_words, plain_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9É_ \t\x1c\N{NO-BREAK SPACE}\x00"), min_size=2))
def test_split_words_respects_text_boundaries(texts):
    for rule, reference_split in (
        (WHITESPACE_DELIMITED, plain_words),
        (ALPHANUMERIC, alphanumeric_words),
    ):
        words = split_words(pa.array(texts, pa.string())[1:], rule)
        actual = [
            words.values()[start:end].to_pylist()
            for start, end in pairwise(words.offsets)
        ]
        assert actual == list(map(reference_split, texts[1:]))
        assert words.texts().to_pylist() == list(map(b" ".join, actual))


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4), st.integers(1, 4))
def test_rebatch_splits_only_at_key_boundaries(keys, input_batch_size, target_rows):
    batches = (
        pa.record_batch({"key": batch_keys})
        for batch_keys in batched(keys, input_batch_size)
    )
    keys_per_batch = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_rows)
    ]
    assert sum(keys_per_batch, []) == keys
    for batch_keys, next_keys in pairwise(keys_per_batch):
        assert batch_keys[-1] < next_keys[0] and batch_keys.index(
            batch_keys[-1]
        ) < target_rows <= len(batch_keys)
