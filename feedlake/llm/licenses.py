"""Detect licence notices, including reworded ones, with a word-level suffix automaton."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.llm.arrays import find_in_sorted, offsets_to_parent_indices, run_offsets
from feedlake.llm.automaton import SuffixAutomaton
from feedlake.llm.license_texts import PHRASES, TEMPLATES
from feedlake.llm.tasks import map_texts
from feedlake.llm.words import ALPHANUMERIC, split_words

LabelledTexts = Sequence[tuple[str, str]]

_FINDINGS_TYPE = "array<struct<label:string,start:long,end:long,coverage:double>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "coverage": pa.float64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and two arrays of findings, ``phrases`` and ``notices``, sorted by position.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each finding
    has a ``label``, word offsets ``start`` and ``end`` (exclusive), and its template ``coverage``.

    Every occurrence of a phrase is reported. For notices, matches of at least ``min_match`` words
    are chained if they follow the template's order and are at most ``max_gap`` words apart in the
    text. A chain qualifies if it covers at least ``min_coverage`` of the template. When chains
    overlap, as they do for related licences, the one matching the most words is kept, along with
    any ties.

    A null or empty text has no words and no findings. Requires no shuffle. See
    :mod:`feedlake.llm` for the rules on ids, duplicate rows and columns.
    """
    scanner = _LicenseScanner(templates, phrases, min_match, max_gap, min_coverage)
    scanner_bc = docs.sparkSession.sparkContext.broadcast(scanner)
    schema = f"n_words long, phrases {_FINDINGS_TYPE}, notices {_FINDINGS_TYPE}"
    return map_texts(docs, lambda texts: scanner_bc.value.scan(texts), schema)


class _Finding(NamedTuple):
    label: str
    start: int
    end: int
    coverage: float


class _MatchChain(NamedTuple):
    """Chained matches spanning words ``[start, end)`` that cover ``covered`` template words."""

    covered: int
    start: int
    end: int
    template_end: int


#: Matches in one text, keyed by template and then by (text start, template start).
_Matches = dict[int, dict[tuple[int, int], _MatchChain]]


class _LicenseScanner:
    def __init__(
        self,
        templates: LabelledTexts,
        phrases: LabelledTexts,
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        if min_match < 2:
            raise ValueError("A match needs at least two words")
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._phrases = len(phrases)
        self._labels, texts = zip(*phrases, *templates)
        words = split_words(pa.array(texts), ALPHANUMERIC)
        self._sizes = words.per_text().tolist()
        self._shortest = min([min_match, *filter(None, self._sizes[: self._phrases])])
        self._vocabulary = words.values().unique()
        ids = words.ids(self._vocabulary)
        sequences = [ids[begin:end].tolist() for begin, end in pairwise(words.offsets)]
        self._automaton = SuffixAutomaton(sequences)
        self._pairs = np.unique(ids[:-1] * len(self._vocabulary) + ids[1:])
        self._single_words = [
            sequence[0] for sequence in sequences if len(sequence) == 1
        ]

    def scan(self, texts: pa.Array) -> dict[str, object]:
        words = split_words(texts, ALPHANUMERIC)
        ids = words.ids(self._vocabulary)
        phrases = [[] for _ in range(len(texts))]
        matches = [defaultdict(dict) for _ in range(len(texts))]
        for text_idx, begin, end in self._promising(ids, words.offsets):
            offset = begin - int(words.offsets[text_idx])
            self._match(
                ids[begin:end].tolist(), offset, phrases[text_idx], matches[text_idx]
            )
        return {
            "n_words": words.per_text(),
            "phrases": pa.array(
                list(map(_sort_by_position, phrases)), _FINDINGS_ARROW_TYPE
            ),
            "notices": pa.array(
                list(map(self._notices, matches)), _FINDINGS_ARROW_TYPE
            ),
        }

    def _promising(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return candidate spans for the automaton. A match cannot cross an unknown bigram."""
        text_idx = offsets_to_parent_indices(offsets)
        pair_idx = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        known, _ = find_in_sorted(
            self._pairs, ids[pair_idx] * len(self._vocabulary) + ids[pair_idx + 1]
        )
        is_candidate = np.isin(ids, self._single_words)
        is_candidate[pair_idx[known]] = is_candidate[pair_idx[known] + 1] = True
        bounds = run_offsets(np.where(is_candidate, text_idx, -1))
        begins = bounds[:-1][is_candidate[bounds[:-1]]]
        ends = bounds[1:][is_candidate[bounds[:-1]]]
        return zip(text_idx[begins].tolist(), begins.tolist(), ends.tolist())

    def _match(
        self, ids: list[int], offset: int, phrases: list[_Finding], matches: _Matches
    ) -> None:
        """Record a span's full phrases and template matches; a match replaces one it extends."""
        for end, (length, state) in enumerate(
            self._automaton.matching_statistics(ids), offset + 1
        ):
            if length < self._shortest:
                continue
            for seq_idx, stop, size in self._automaton.occurrences(
                length, state, self._shortest
            ):
                start = end - size
                if seq_idx < self._phrases and size == self._sizes[seq_idx]:
                    phrases.append(_Finding(self._labels[seq_idx], start, end, 1.0))
                elif seq_idx >= self._phrases and size >= self._min_match:
                    matches[seq_idx][start, stop - size] = _MatchChain(
                        size, start, end, stop
                    )

    def _notices(self, matches: _Matches) -> list[_Finding]:
        candidates = sorted(
            (
                -chain.covered,
                -coverage,
                chain.end - chain.start,
                chain.start,
                self._labels[seq_idx],
            )
            for seq_idx, template_matches in matches.items()
            for chain in self._chains(template_matches.values())
            if (coverage := chain.covered / self._sizes[seq_idx]) >= self._min_coverage
        )
        notices, assigned = [], {}
        for *rank, size, start, label in candidates:
            overlaps = [
                assigned[pos] for pos in range(start, start + size) if pos in assigned
            ]
            if all(
                rank == other_rank and label not in labels
                for other_rank, labels in overlaps
            ):
                notices.append(_Finding(label, start, start + size, -rank[1]))
                for pos in range(start, start + size):
                    assigned.setdefault(pos, (rank, set()))[1].add(label)
        return _sort_by_position(notices)

    def _chains(self, matches: Iterable[_MatchChain]) -> list[_MatchChain]:
        """Return the best chain ending at each match, sorted by end position."""
        chains: list[_MatchChain] = []
        for match in sorted(matches, key=lambda match: match.end):
            best = match
            for prev in reversed(chains):
                if match.start - prev.end > self._max_gap:
                    break
                advance = min(
                    match.end - prev.end, match.template_end - prev.template_end
                )
                if (gain := min(match.covered, advance)) > 0:
                    extended = match._replace(
                        covered=prev.covered + gain, start=prev.start
                    )
                    best = max(best, extended)
            chains.append(best)
        return chains


def _sort_by_position(findings: list[_Finding]) -> list[_Finding]:
    return sorted(findings, key=lambda finding: (finding.start, finding))
