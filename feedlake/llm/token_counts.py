"""Exact token counting that uses vocabulary lookups to skip most BPE merges.

A tokenizer splits a text into *pre-tokens* and applies merges to each one independently. Before
the job starts, every vocabulary entry is encoded in isolation; those that encode to a single token
are *whole* tokens. In the corpus, a pre-token that matches a whole token counts as 1 without any
merging. Only the remaining pre-tokens are merged, after deduplication within each chunk of texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from feedlake.llm.arrays import to_binary_array, buffers, from_buffers, sizes_to_offsets
from feedlake.llm.tasks import map_texts
from feedlake.llm.words import SPACE

_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Larger chunks have a higher share of duplicate pre-tokens, so deduplication saves more work.
_TOKENIZER_CHUNK_BYTES = 2**22


def count_tokens(
    docs: DataFrame, tokenizer_path: str, base_dir: str | None = None
) -> DataFrame:
    """Add ``n_tokens``, each text's total token count, and ``n_whole``, the count found by lookup.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a Hugging Face tokenizers ``.json`` file. A
    relative path is resolved against ``base_dir``, which defaults to ``TOKENIZER_DIR``; only the
    driver needs the file. Counts match the library's without BOS/EOS tokens, truncation or padding.
    A SentencePiece model is rejected if that cannot be guaranteed.

    A null or empty text has 0 tokens. No shuffle is required. See :mod:`feedlake.llm` for the rules
    on ids, duplicate rows and columns.
    """
    path = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_path)
    backends = {".model": _SentencePieceBpe, ".json": _TokenizerJson}
    if path.suffix not in backends:
        raise ValueError(f"{path.name} is neither a .model nor a .json file")
    counter_bc = docs.sparkSession.sparkContext.broadcast(
        _TokenCounter(backends[path.suffix](path))
    )
    schema = "n_tokens long, n_whole long"
    return map_texts(
        docs,
        lambda texts: counter_bc.value.count(texts),
        schema,
        limit=_TOKENIZER_CHUNK_BYTES,
    )


class _Tokenizer(Protocol):
    def vocabulary(self) -> list[bytes]:
        """Return the vocabulary entries as they would appear in a pre-token."""

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts and the offsets that delimit each text."""

    def merge(self, pre_tokens: Sequence[bytes]) -> list[int]:
        """Return the number of tokens in each pre-token."""


class _TokenCounter:
    def __init__(self, tokenizer: _Tokenizer):
        self._tokenizer = tokenizer
        vocab = tokenizer.vocabulary()
        whole_tokens = [
            token for token, count in zip(vocab, tokenizer.merge(vocab)) if count == 1
        ]
        self._whole = pa.array(whole_tokens, pa.large_binary())

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        pre_tokens, offsets = self._tokenizer.pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        is_whole = pc.is_in(encoded.dictionary, self._whole).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(is_whole), np.int64)
        to_merge = encoded.dictionary.filter(~is_whole).to_numpy(zero_copy_only=False)
        token_counts[~is_whole] = self._tokenizer.merge(to_merge.tolist())
        indices = encoded.indices.to_numpy()
        return {
            "n_tokens": np.diff(sizes_to_offsets(token_counts[indices])[offsets]),
            "n_whole": np.diff(sizes_to_offsets(is_whole[indices])[offsets]),
        }


class _SentencePieceBpe:
    """Backend for SentencePiece BPE models.

    These models merge across the entire text, so pre-token boundaries have to be derived. If no
    piece has a space after a non-space character, no merge crosses the start of a run of spaces.
    """

    def __init__(self, path: Path):
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=path.read_bytes()
        )
        probe = "  A\t\N{LATIN SMALL LIGATURE FI}\N{NO-BREAK SPACE}  b "
        normalized = model.normalize(probe).replace(_SENTENCEPIECE_SPACE, " ")
        if normalized not in (probe, " " + probe):
            raise ValueError(f"{path.name} rewrites texts before it merges them")
        if any(re.search(rb"[^ ] ", piece) for piece in self._pieces()):
            raise ValueError(f"{path.name} has pieces that reach across words")
        self._adds_space = normalized != probe
        self._lone_space = len(model.encode("a ")) - len(model.encode("a"))

    def vocabulary(self) -> list[bytes]:
        return [
            piece
            for piece in self._pieces()
            if piece.startswith(b" ") or not self._adds_space
        ]

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = buffers(
            pc.replace_substring(to_binary_array(texts), _SENTENCEPIECE_SPACE, " ")
        )
        non_empty = np.diff(offsets) > 0
        if self._adds_space:
            data = np.insert(data, offsets[:-1][non_empty], SPACE)
            offsets = offsets + sizes_to_offsets(non_empty)
        is_start = data == SPACE
        is_start[1:] &= data[:-1] != SPACE
        is_start[offsets[:-1][non_empty]] = True
        starts = np.flatnonzero(is_start)
        return from_buffers(data, np.append(starts, len(data))), np.searchsorted(
            starts, offsets
        )

    def merge(self, pre_tokens: Sequence[bytes]) -> list[int]:
        if self._adds_space:
            pre_tokens = [pre_token[1:] for pre_token in pre_tokens]
        merged = self._model.encode(list(pre_tokens), num_threads=1)
        return [len(tokens) or self._lone_space for tokens in merged]

    def _pieces(self) -> list[bytes]:
        pieces = map(self._model.id_to_piece, range(len(self._model)))
        return [piece.replace(_SENTENCEPIECE_SPACE, " ").encode() for piece in pieces]


class _TokenizerJson:
    """Backend that applies a JSON file's normalizer and pre-tokenizer between special tokens."""

    # Sentinel for a special token. It is invalid UTF-8, so it cannot collide with real text.
    _SPECIAL = b"\xff"

    def __init__(self, path: Path):
        self._library = tokenizers.Tokenizer.from_file(str(path))
        added = self._library.get_added_tokens_decoder().values()
        if any(token.lstrip or token.rstrip or token.single_word for token in added):
            raise ValueError(
                f"{path.name} has special tokens that depend on their neighbours"
            )
        self._raw = _compile_alternation(
            [token.content for token in added if not token.normalized]
        )
        self._normalized = _compile_alternation(
            [self._normalize(t.content) for t in added if t.normalized]
        )

    def vocabulary(self) -> list[bytes]:
        suffix = getattr(self._library.model, "end_of_word_suffix", None) or ""
        tokens = self._library.get_vocab(with_added_tokens=False)
        return [
            self._SPECIAL,
            *{token.removesuffix(suffix).encode() for token in tokens},
        ]

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        pre_tokenized = pa.array(
            map(self._cut, texts.to_pylist()), pa.large_list(pa.large_binary())
        )
        return pre_tokenized.values, pre_tokenized.offsets.to_numpy()

    def merge(self, pre_tokens: Sequence[bytes]) -> list[int]:
        tokenize = self._library.model.tokenize
        return [
            1 if token == self._SPECIAL else len(tokenize(token.decode()))
            for token in pre_tokens
        ]

    def _cut(self, text: str | None) -> list[bytes]:
        normalized = map(self._normalize, self._raw.split(text or ""))
        segments = [
            segment for part in normalized for segment in self._normalized.split(part)
        ]
        special_tokens = [self._SPECIAL] * (len(segments) - 1)
        if pre_tokenizer := self._library.pre_tokenizer:
            segments = [
                word
                for segment in segments
                for word, _ in pre_tokenizer.pre_tokenize_str(segment)
            ]
        return special_tokens + [segment.encode() for segment in segments if segment]

    def _normalize(self, text: str) -> str:
        normalizer = self._library.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)


def _compile_alternation(literals: Sequence[str]) -> re.Pattern:
    """Compile a regex that matches any literal, longest first. With no literals it never matches."""
    return re.compile(
        "|".join(map(re.escape, sorted(literals, key=len, reverse=True))) or "(?!)"
    )
