"""Detect documents contaminated with benchmark test items.

The items are indexed with BM25. Each document is split into overlapping passages that are used
as queries, and each item that reaches its score threshold is verified against the full document.

An item's threshold is the score of its lowest-scoring n-gram of ``min_run`` words. Every such
n-gram falls within one passage, so retrieval cannot miss an item that verification would accept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from feedlake.functions.constants import union_all
from feedlake.functions.text import unique_column_name
from feedlake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    chunk_slices,
    run_offsets,
    spread,
)
from feedlake.llm.documents import KEY, join_results, select_key_and_text
from feedlake.llm.tasks import map_texts
from feedlake.llm.wand import BlockMaxIndex
from feedlake.llm.words import ALPHANUMERIC, split_words
from feedlake.scaling.scratch import ScratchDir, materialize

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
#: Trailing fraction of an item that is treated as the answer when no separate answer is given.
ANSWER_SHARE = 1 / 3

_THRESHOLD = 2**20
_PASSAGE_WORDS_PER_BATCH = 2**16
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a document as containing a benchmark item.

    The two must share an n-gram of ``min_run`` words, or the whole item if it is shorter. Shared
    n-grams of ``overlap_run`` words must also cover ``min_overlap`` of the question or the answer.
    """

    min_run: int = 13
    overlap_run: int = 5
    min_overlap: float = 0.5
    passage_words: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.overlap_run <= self.min_run <= self.passage_words:
            raise ValueError("Need 0 < overlap_run <= min_run <= passage_words")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    question: Column | str = "text",
    answer: Column | str | None = None,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 2**23,
) -> DataFrame:
    """Add ``leaks``: each matched item's ``item_id``, ``question_overlap`` and ``answer_overlap``.

    Matching ignores ASCII case, punctuation and whitespace. The array is sorted, and is empty for
    clean, null or empty text. Items without words never match, and duplicate items are listed once.

    Each broadcast index holds about ``index_bytes`` of items and is searched map-side, without a
    shuffle. A larger benchmark needs one more pass per additional index and a join, and gives the
    same result. See :mod:`feedlake.llm` for the conventions on ids, duplicate rows and columns.
    """
    spark = docs.sparkSession
    answer = lit(None).cast("string") if answer is None else answer
    items = items.select("item_id", question, answer).toDF(
        "item_id", "question", "answer"
    )
    leak_schema = (
        f"struct<item_id: {items.schema['item_id'].dataType.simpleString()},"
        " question_overlap: double, answer_overlap: double>"
    )

    def search(df: DataFrame, index: Broadcast[_ItemIndex]) -> DataFrame:
        return map_texts(
            df, lambda texts: index.value.leaks(texts), f"leaks array<{leak_schema}>"
        )

    indexes = map(
        spark.sparkContext.broadcast, _build_indexes(items, rule, index_bytes)
    )
    if (first_index := next(indexes, None)) is None:
        return docs.drop("leaks").withColumn(
            "leaks", array().cast(f"array<{leak_schema}>")
        )
    checked_docs = search(docs, first_index)
    extra_matches = []
    extra_col = unique_column_name("more_leaks", docs)
    with ScratchDir(spark, "leaks") as scratch:
        for index in indexes:
            matches = search(select_key_and_text(docs), index).select(
                KEY, explode("leaks").alias("leak")
            )
            extra_matches.append(scratch.keep(matches))
            index.destroy()
        if not extra_matches:
            return checked_docs.withColumn("leaks", sort_array("leaks"))
        matches = union_all(spark, extra_matches, f"{KEY} binary, leak {leak_schema}")
        matches_by_doc = materialize(
            matches.groupBy(KEY).agg(collect_set("leak").alias(extra_col))
        )
    leaks = sort_array(concat("leaks", coalesce(extra_col, array())))
    return (
        join_results(checked_docs, matches_by_doc)
        .withColumn("leaks", leaks)
        .drop(extra_col)
    )


def _build_indexes(
    items: DataFrame, rule: LeakRule, index_bytes: int
) -> Iterator[_ItemIndex]:
    """Shard the distinct items that contain words, and lazily build one index per shard."""
    items = items.withColumn("text", concat_ws(" ", "question", "answer"))
    items = items.where(col("text").rlike(r"[\p{Alnum}\P{ASCII}]")).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / index_bytes
    )
    for shard_id in range(num_shards):
        shard = items.where(
            pmod(xxhash64("item_id", "text"), num_shards) == shard_id
        ).toArrow()
        if len(shard):
            yield _ItemIndex(shard, rule)


class _ItemIndex:
    def __init__(self, items: pa.Table, rule: LeakRule):
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        self._vocabulary = words.values().unique()
        self._ids = words.ids(self._vocabulary)
        self._offsets = words.offsets
        sizes = words.per_text()
        answer_sizes = split_words(
            items["answer"].combine_chunks(), ALPHANUMERIC
        ).per_text()
        self._question_sizes = sizes - np.where(
            answer_sizes, answer_sizes, (sizes * ANSWER_SHARE).astype(int)
        )
        self._runs = np.minimum(sizes, rule.min_run)
        ngram_items, ngram_starts = spread(self._offsets[:-1], sizes - self._runs + 1)
        self._index = self._build_index(ngram_items, ngram_starts)
        hashes = _run_hashes(self._ids, ngram_starts, self._runs[ngram_items])
        self._run_hashes = pd.Index(np.unique(hashes + ngram_items))

    def leaks(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the list of benchmark items found in each text of a batch."""
        words = split_words(texts, ALPHANUMERIC)
        token_ids = words.ids(self._vocabulary)
        leaks = []
        for doc, candidates in groupby(
            sorted(set(self._suspects(token_ids, words.offsets))), itemgetter(0)
        ):
            doc_tokens = token_ids[words.offsets[doc] : words.offsets[doc + 1]].tolist()
            leaks += [
                (doc, *leak)
                for leak in self._verify(doc_tokens, [item for _, item in candidates])
            ]
        doc, item, question_overlap, answer_overlap = (
            np.array(leaks).reshape(-1, 4).T.copy()
        )
        matches = pa.StructArray.from_arrays(
            [self._item_ids.take(item.astype(int)), question_overlap, answer_overlap],
            ["item_id", "question_overlap", "answer_overlap"],
        )
        offsets = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
        return {"leaks": pa.ListArray.from_arrays(offsets, matches)}

    def _build_index(
        self, ngram_items: np.ndarray, ngram_starts: np.ndarray
    ) -> BlockMaxIndex:
        """Index BM25 weights, scaled so each item's lowest n-gram score just meets the threshold."""
        sizes = np.diff(self._offsets)
        postings = np.unique_all(
            offsets_to_parent_indices(self._offsets) << 32 | self._ids
        )
        items = postings.values >> 32
        terms = postings.values & _LOW_32_BITS_MASK
        term_freqs = postings.counts
        doc_freqs = np.bincount(terms)[terms]
        idf = np.log1p((len(sizes) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * sizes[items] / sizes.mean())
        weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)

        posting_idx = postings.inverse_indices
        order = np.argsort(posting_idx, kind="stable")
        previous_occurrence = np.full(len(posting_idx), -1)
        previous_occurrence[order[1:]] = np.where(
            np.diff(posting_idx[order]) == 0, order[:-1], -1
        )
        scores = np.zeros(len(ngram_starts))
        for offset in range(self._rule.min_run):
            in_bounds = offset < self._runs[ngram_items]
            starts = ngram_starts[in_bounds]
            is_first_occurrence = previous_occurrence[starts + offset] < starts
            scores[in_bounds] += (
                weights[posting_idx[starts + offset]] * is_first_occurrence
            )
        min_scores = np.minimum.reduceat(scores, run_offsets(ngram_items)[:-1])
        impacts = np.ceil(weights / min_scores[items] * _THRESHOLD).astype(np.int64)
        return BlockMaxIndex(terms, items, np.minimum(impacts, _THRESHOLD))

    def _suspects(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Query every passage and yield candidate (document, item) pairs sharing an n-gram hash."""
        width = self._rule.passage_words
        stride = width - self._rule.min_run + 1
        remaining = np.maximum(np.diff(offsets) - width, 0)
        doc, passage_no = spread(
            np.zeros_like(remaining), 1 + (remaining + stride - 1) // stride
        )
        starts = offsets[doc] + passage_no * stride
        lengths = np.minimum(width, offsets[doc + 1] - starts)
        for batch in chunk_slices(lengths, _PASSAGE_WORDS_PER_BATCH):
            batch_starts = starts[batch] - starts[batch.start]
            batch_lengths = lengths[batch]
            tokens = token_ids[starts[batch.start] :][
                : batch_starts[-1] + batch_lengths[-1]
            ]
            passage, positions = spread(batch_starts, batch_lengths)
            query_terms = np.sort(
                (passage << 32 | tokens[positions])[tokens[positions] >= 0]
            )
            query_terms = query_terms[run_offsets(query_terms)[:-1]]
            passage, item = self._index.search(
                query_terms >> 32, query_terms & _LOW_32_BITS_MASK, _THRESHOLD
            )

            hit, ngram_starts = spread(
                batch_starts[passage],
                np.maximum(batch_lengths[passage] - self._runs[item] + 1, 0),
            )
            hashes = (
                _run_hashes(tokens, ngram_starts, self._runs[item][hit]) + item[hit]
            )
            hit = np.unique(hit[self._run_hashes.get_indexer(hashes) >= 0])
            yield from zip(doc[batch][passage[hit]].tolist(), item[hit].tolist())

    def _verify(
        self, doc_tokens: list[int], candidates: list[int]
    ) -> Iterator[tuple[int, float, float]]:
        """Yield the candidates that match the full document under the rule, with their overlaps."""
        get_doc_ngrams = cache(lambda n: set(_runs(doc_tokens, n)))
        for item in candidates:
            item_tokens = self._ids[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            if get_doc_ngrams(self._runs[item]).isdisjoint(
                _runs(item_tokens, self._runs[item])
            ):
                continue
            n, covered = min(self._rule.overlap_run, len(item_tokens)), np.zeros(
                len(item_tokens)
            )
            for start, ngram in enumerate(_runs(item_tokens, n)):
                if ngram in get_doc_ngrams(n):
                    covered[start : start + n] = 1
            parts = np.split(covered, [self._question_sizes[item]])
            overlaps = [part.sum() / max(len(part), 1) for part in parts]
            if max(overlaps) >= self._rule.min_overlap:
                yield item, *overlaps


def _runs(tokens: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(tokens[offset:] for offset in range(n)))


def _run_hashes(
    token_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes, modulo 2**64, of variable-length n-grams."""
    powers, inverse_powers = (
        np.cumprod(
            np.full(len(token_ids), pow(_GOLDEN_RATIO, exponent, 2**64), np.uint64)
        ).view(np.int64)
        for exponent in (1, -1)
    )
    prefix_sums = sizes_to_offsets((token_ids + 2) * powers)
    return (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
