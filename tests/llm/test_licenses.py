"""Test the suffix automaton against brute-force search, and license notice detection."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from feedlake.llm.automaton import SuffixAutomaton
from feedlake.llm.license_texts import PHRASES, TEMPLATES
from feedlake.llm.licenses import scan_licenses
from feedlake.llm.queries import document_licenses
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    documents,
    generate_text,
)

TOKENS = st.lists(st.integers(0, 2), max_size=12).map(bytes)


def places(text: str | None, phrases=PHRASES) -> list[tuple[int, str]]:
    words = alphanumeric_words(text)
    tokenized_phrases = [
        (label, alphanumeric_words(phrase)) for label, phrase in phrases
    ]
    return sorted(
        (start, label)
        for start in range(len(words))
        for label, phrase in tokenized_phrases
        if words[start : start + len(phrase)] == phrase
    )


@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_automaton_finds_all_longest_matches(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (length, state) in enumerate(automaton.matching_statistics(text), 1):
        expected = {
            (sequence_index, sequence_end): match_length
            for sequence_index, sequence in enumerate(sequences)
            for sequence_end in range(len(sequence) + 1)
            for match_length in range(1, end + 1)
            if sequence[:sequence_end].endswith(text[end - match_length : end])
        }
        assert length == max(expected.values(), default=0)
        actual = sorted(automaton.occurrences(length, state, 1))
        assert actual == sorted(
            (*location, match_length) for location, match_length in expected.items()
        )


def test_finds_all_phrase_occurrences_in_long_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = "CC-BY|cc|by|General\nPublic|LICENSE|all|rights reserved|éby|the GNU|. |copyleft"
    rows = [(n, " ".join(rng.choices(fragments.split("|"), k=n))) for n in range(200)]
    rows += [
        (200, "ends in cc"),
        (201, "by itself"),
        (202, generate_text(1, 300_000) + " cc_by"),
    ]
    rows += EDGE_CASE_ROWS
    phrases = [*PHRASES, ("left", "copyleft"), ("twice", "cc cc")]
    docs = corpus.with_conflicting_columns(
        documents(spark, rows, parts=1).sortWithinPartitions("doc_id")
    )
    results = scan_licenses(docs, phrases=phrases).collect()
    corpus.assert_columns_preserved(results)
    assert len(results) == len(rows)
    for row in results:
        assert row.n_words == len(alphanumeric_words(row.text))
        assert [(hit.start, hit.label) for hit in row.phrases] == places(
            row.text, phrases
        )


def test_distinguishes_similar_license_templates(spark):
    rows = [
        (1, f"{generate_text(label, 7)}\n{text.upper()}\n", label)
        for label, text in TEMPLATES
    ]
    for row in scan_licenses(documents(spark, rows, "label")).collect():
        assert row.notices == [(row.label, 7, row.n_words, 1.0)]


def test_chains_matches_across_edits_but_not_reordering(spark):
    words = [f"w{n}" for n in range(40)]
    texts = [
        [*words[:10], "inserted", "here", *words[10:25], "changed", *words[27:]],
        [*words[20:], *words[:20]],
        [*words[:20], *["far"] * 13, *words[20:]],
        [*words, "and", *words],
    ]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    results = sorted(scan_licenses(docs, [("own", " ".join(words))]).collect())
    repeated_notices = [("own", 0, 40, 1.0), ("own", 41, 81, 1.0)]
    assert [row.notices for row in results] == [
        [("own", 0, 41, 0.95)],
        [],
        [],
        repeated_notices,
    ]


def test_document_licenses_query_on_sample_data(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in corpus.read_sample_table(sample_dir)}
    rows = document_licenses(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any("mit" in row.labels for row in rows)
    for row in rows:
        matches = places(texts[row.doc_id])
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert (row.n_base, row.first_word, row.last_word) == (
            len(matches),
            starts[0],
            starts[-1],
        )
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
            row.labels.split(",")
        )
        assert (0 < row.score <= 1) == bool(row.labels)


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
