"""Vectorized tokenization of texts into lowercase words."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.arrays import to_binary_array, buffers, from_buffers

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


#: Words are delimited by ASCII whitespace.
WHITESPACE_DELIMITED = _build_translation_table(string.whitespace.encode())
#: Words consist of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in a flat buffer.

    ``joined`` holds every word followed by one space. Word *i* begins at byte ``starts[i]``, and
    text *t* contains the words from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    joined: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def per_text(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def values(self) -> pa.Array:
        """Return all words in order."""
        return pc.binary_slice(from_buffers(self.joined, self.starts), 0, -1)

    def ids(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.values(), vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def texts(self) -> pa.Array:
        """Return each text as its words joined by single spaces."""
        return pc.binary_slice(
            from_buffers(self.joined, self.starts[self.offsets]), 0, -1
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split using :data:`WHITESPACE_DELIMITED` or :data:`ALPHANUMERIC`. Nulls have no words."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    data, text_offsets = buffers(
        pc.binary_join_element_wise(to_binary_array(texts), empty, space)
    )
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = normalized != SPACE
    is_word_end = np.zeros_like(in_word)
    is_word_end[1:] = in_word[:-1] & ~in_word[1:]
    joined = normalized[in_word | is_word_end]
    starts = np.concatenate([[0], np.flatnonzero(joined == SPACE) + 1])
    return Words(
        joined, starts, np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
    )
