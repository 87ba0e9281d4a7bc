"""Byte-level prediction by partial matching (PPM) with static counts.

A symbol is a byte or the end-of-text marker. It is encoded in the longest context in which it was
seen. Each longer known context costs an escape, estimated by method C (Moffat, 1990), and excludes
the symbols it could have encoded itself. Below the empty context, the remaining symbols are
uniformly distributed, so the probabilities in every context sum to 1.

A *gram* packs a symbol and its context into one integer: nine bits per symbol, with the most recent
symbol in the lowest bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedlake.llm.arrays import (
    buffers,
    find_in_sorted,
    offsets_to_parent_indices,
    run_offsets,
)

SYMBOL_BITS = 9
END = 256
ALPHABET_SIZE = 257
MAX_ORDER = 6

_GRAMS_PER_BATCH = 2**21

Counts = tuple[np.ndarray, np.ndarray]


def gram_mask(order: int) -> int:
    """Return the bitmask that selects a gram's symbol and ``order`` symbols of context."""
    return (1 << SYMBOL_BITS * (order + 1)) - 1


def validate_order(order: int) -> None:
    """Raise ``ValueError`` unless the context length is positive and its grams fit in a long."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")


def iter_text_grams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and gram for every byte and end-of-text marker, in bounded batches.

    The context before a text's first byte is padded with ``END``.
    """
    data, offsets = buffers(texts)
    symbols = np.insert(data.astype(np.uint16), [0] * order + offsets[1:].tolist(), END)
    offsets = offsets + np.arange(len(offsets))
    padding = sum(END << SYMBOL_BITS * lag for lag in range(order + 1))
    for begin in range(0, offsets[-1], _GRAMS_PER_BATCH):
        end = min(begin + _GRAMS_PER_BATCH, offsets[-1])
        grams = np.zeros(end - begin, np.int64)
        for shift in range(order + 1):
            grams <<= SYMBOL_BITS
            grams |= symbols[begin + shift : end + shift]
        for depth in range(order):
            pad_idx = offsets[:-1][np.diff(offsets) > depth] + depth
            pad_idx = pad_idx[(begin <= pad_idx) & (pad_idx < end)] - begin
            grams[pad_idx] = grams[pad_idx] & gram_mask(depth) | padding & ~gram_mask(
                depth
            )
        yield offsets_to_parent_indices(offsets.clip(begin, end)), grams


def reduce_counts_to_order(order: int, grams: np.ndarray, counts: np.ndarray) -> Counts:
    """Truncate contexts to ``order`` and return the sorted unique grams with summed counts."""
    truncated, inverse = np.unique(grams & gram_mask(order), return_inverse=True)
    return truncated, np.bincount(inverse, counts, len(truncated))


class _Level(NamedTuple):
    grams: np.ndarray
    counts: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    masses: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A context trie, stored level by level, with the code length of each symbol and escape.

    Every symbol seen in a context was also seen in its parent, so exclusions are known in advance
    and the bits they save are precomputed into each escape's code length.
    """

    def __init__(self, levels: Sequence[Counts]):
        self._levels: list[_Level] = []
        for grams, counts in levels:
            self._levels.append(self._next_level(grams, counts))

    @classmethod
    def from_grams(
        cls, order: int, grams: np.ndarray, counts: np.ndarray
    ) -> ContextTree:
        """Build a context tree from grams and their counts."""
        return cls(
            [reduce_counts_to_order(depth, grams, counts) for depth in range(order + 1)]
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits of each gram's symbol given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self._levels))):
            truncated = grams[pending] & gram_mask(depth)
            seen, indices = find_in_sorted(level.grams, truncated)
            bits[pending[seen]] += level.symbol_bits[indices]
            pending = pending[~seen]
            known, indices = find_in_sorted(
                level.contexts, truncated[~seen] >> SYMBOL_BITS
            )
            bits[pending[known]] += level.escape_bits[indices]
        bits[pending] += np.log2(ALPHABET_SIZE)
        return bits

    def _next_level(self, grams: np.ndarray, counts: np.ndarray) -> _Level:
        depth = len(self._levels)
        bounds = run_offsets(grams >> SYMBOL_BITS)
        context_idx = offsets_to_parent_indices(bounds)
        escapes = np.diff(bounds)
        contexts = grams[bounds[:-1]] >> SYMBOL_BITS
        masses = np.bincount(context_idx, counts) + escapes
        if depth:
            parent = self._levels[-1]
            parent_counts = parent.counts[
                np.searchsorted(parent.grams, grams & gram_mask(depth - 1))
            ]
            parent_masses = parent.masses[
                np.searchsorted(parent.contexts, contexts & gram_mask(depth - 2))
            ]
            remaining = (
                parent_masses - np.bincount(context_idx, parent_counts)
            ) / parent_masses
        else:
            remaining = np.maximum(ALPHABET_SIZE - escapes, 1) / ALPHABET_SIZE
        symbol_bits = np.log2(masses[context_idx] / counts)
        escape_bits = np.log2(masses / escapes * remaining)
        return _Level(grams, counts, symbol_bits, contexts, masses, escape_bits)
