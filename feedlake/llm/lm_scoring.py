"""Score documents with a byte-level PPM model of a whole corpus and a word unigram baseline.

The model retains every gram and word in the training data, so it is stored as two tables rather
than in memory. The most frequent entries are broadcast, so most of each text is scored map-side.
Only rare words and grams are shuffled to join with the tables, which avoids hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    shiftright,
)

from feedlake.llm import ppm
from feedlake.llm.arrays import (
    group_into_lists,
    offsets_to_parent_indices,
    rebatch_by_key,
)
from feedlake.llm.documents import KEY, join_results, select_key_and_text
from feedlake.llm.tasks import Batches, map_batches, iter_text_chunks
from feedlake.llm.words import WHITESPACE_DELIMITED, Words, split_words
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import ScratchDir, materialize

_GRAMS_PER_TREE = 2**18
_MAX_BUFFERED_COUNTS = 2**19


@dataclass(frozen=True)
class CorpusModel:
    """Tables with the ``count`` of each ``gram`` (see :mod:`feedlake.llm.ppm`) and each ``word``.

    The end-of-text token is stored as the empty word. Save both tables to reuse the model.
    """

    order: int
    grams: DataFrame
    words: DataFrame


def train_model(docs: DataFrame, order: int = 5) -> CorpusModel:
    """Count words, and grams with ``order`` bytes of context. Duplicate rows count each time.

    Each text is normalised to its words, lowercased (A-Z only), joined by single spaces and
    followed by an end-of-text token. A null or blank text contributes only that token.
    """
    ppm.validate_order(order)

    def count_grams(words: Words) -> Iterator[Sequence]:
        for _, grams in ppm.iter_text_grams(words.texts(), order):
            yield np.unique(grams, return_counts=True)

    def count_words(words: Words) -> Iterator[Sequence]:
        yield _flatten_tokens(words).value_counts().flatten()

    return CorpusModel(
        order,
        _aggregate_counts(docs, count_grams, "gram", "long"),
        _aggregate_counts(docs, count_words, "word", "binary"),
    )


def score_documents(
    docs: DataFrame, model: CorpusModel, top_k: int = 2**18
) -> DataFrame:
    """Add ``score``, the log10 probability of each full text under the pretrained PPM model.

    Also adds ``n_tokens``, the word count plus the end-of-text token; ``n_known``, how many of
    those were seen in training; ``train_tokens``; and ``base_score``, the unigram log10 probability
    with add-0.5 smoothing over the vocabulary plus one unknown word. A null or blank text is scored
    as a single end-of-text token. A model trained on no texts is uniform over all 257 symbols.

    At most ``top_k`` words and twice as many grams are broadcast; this does not affect the scores.
    See :mod:`feedlake.llm` for the rules on ids, duplicate rows and columns.
    """
    sc = docs.sparkSession.sparkContext
    train_tokens, vocab_size = model.words.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    upper_trie_bc = sc.broadcast(_collect_upper_trie_counts(model))
    common_grams = _compute_code_lengths(
        model, upper_trie_bc, _most_frequent(model.grams, 2 * top_k)
    )
    common_words = _most_frequent(model.words, top_k)
    frequent_bc = sc.broadcast(
        _FrequentModel(model.order, common_words.toArrow(), common_grams.toArrow())
    )

    def score_frequent(batches: Batches) -> Batches:
        return map(frequent_bc.value.settle, iter_text_chunks(batches))

    with ScratchDir(docs.sparkSession, "scores") as scratch:
        frequent_scores = scratch.keep(
            map_batches(
                select_key_and_text(docs), score_frequent, _FrequentModel.SCHEMA
            )
        )
        words = frequent_scores.select(KEY, explode("rare_words").alias("word"))
        grams = frequent_scores.select(KEY, explode("rare_grams").alias("gram"))
        rare_words = skew_join(words, model.words, "word").select(
            KEY, lit(1).alias("n_known"), log10(2 * col("count") + 1).alias("gain")
        )
        lengths = scratch.keep(
            _compute_code_lengths(model, upper_trie_bc, grams.select("gram").distinct())
        )
        rare_grams = skew_join(grams, lengths, "gram").drop("gram")
        partial_scores = (
            frequent_scores.drop("rare_words", "rare_grams")
            .unionByName(rare_words, allowMissingColumns=True)
            .unionByName(rare_grams, allowMissingColumns=True)
        )
        # Duplicate rows each add partial scores under the same key, so divide by the copy count.
        n_copies = count("n_tokens")
        n_tokens = F.max("n_tokens")
        unknown_log_prob = -math.log10(2 * train_tokens + vocab_size + 1)
        scores = partial_scores.groupBy(KEY).agg(
            n_tokens.alias("n_tokens"),
            (F.sum("n_known") / n_copies).cast("long").alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (F.sum("gain") / n_copies + n_tokens * unknown_log_prob).alias(
                "base_score"
            ),
            (F.sum("bits") / n_copies * -math.log10(2)).alias("score"),
        )
        return join_results(docs, materialize(scores))


class _FrequentModel:
    """A model's most frequent entries. A word's *gain* is its log10 odds against an unknown one."""

    SCHEMA = (
        f"{KEY} binary, n_tokens long, n_known long, gain double, rare_words array<binary>,"
        " bits double, rare_grams array<long>"
    )

    def __init__(self, order: int, words: pa.Table, grams: pa.Table):
        self._order = order
        self._words = words["word"].combine_chunks()
        self._grams = pd.Index(grams["gram"].to_numpy())
        # Append a zero so that a lookup miss (index -1) contributes nothing.
        self._gains = np.append(np.log10(2 * words["count"].to_numpy() + 1), 0)
        self._bits = np.append(grams["bits"].to_numpy(), 0)

    def settle(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Sum each document's scores for frequent words and grams, and list the rare ones."""
        words = split_words(docs["text"], WHITESPACE_DELIMITED)
        return pa.record_batch(
            {KEY: docs[KEY], **self._by_word(words), **self._by_gram(words)}
        )

    def _by_word(self, words: Words) -> dict[str, object]:
        n_texts = len(words.offsets) - 1
        tokens = _flatten_tokens(words)
        text_idx = np.concatenate(
            [offsets_to_parent_indices(words.offsets), np.arange(n_texts)]
        )
        word_idx = pc.index_in(tokens, self._words).fill_null(-1).to_numpy()
        rare_idx = np.flatnonzero(word_idx < 0)
        rare_idx = rare_idx[np.argsort(text_idx[rare_idx], kind="stable")]
        return {
            "n_tokens": words.per_text() + 1,
            "n_known": np.bincount(text_idx[word_idx >= 0], minlength=n_texts),
            "gain": np.bincount(text_idx, self._gains[word_idx]),
            "rare_words": group_into_lists(
                tokens.take(rare_idx), text_idx[rare_idx], n_texts
            ),
        }

    def _by_gram(self, words: Words) -> dict[str, object]:
        n_texts = len(words.offsets) - 1
        bits, rare_chunks = np.zeros(n_texts), []
        for text_idx, grams in ppm.iter_text_grams(words.texts(), self._order):
            gram_idx = self._grams.get_indexer(grams)
            bits += np.bincount(text_idx, self._bits[gram_idx], n_texts)
            rare_idx = np.flatnonzero(gram_idx < 0)
            rare_chunks.append((grams[rare_idx], text_idx[rare_idx]))
        grams, text_idx = map(np.concatenate, zip(*rare_chunks))
        return {"bits": bits, "rare_grams": group_into_lists(grams, text_idx, n_texts)}


def _flatten_tokens(words: Words) -> pa.Array:
    """Return all words in a chunk of texts, followed by one end-of-text token per text."""
    end_tokens = pa.repeat(b"", len(words.offsets) - 1)
    return pa.concat_arrays([words.values().cast(pa.binary()), end_tokens])


def _aggregate_counts(
    docs: DataFrame,
    count_fn: Callable[[Words], Iterable[Sequence]],
    key_col: str,
    key_type: str,
) -> DataFrame:
    """Sum the counts per value over all texts, pre-aggregating in a bounded buffer per task."""

    def combine(buffer: list[pa.RecordBatch]) -> Batches:
        groups = pa.Table.from_batches(buffer).group_by(key_col, use_threads=False)
        sums = groups.aggregate([("count", "sum")]).select([key_col, "count_sum"])
        return sums.rename_columns([key_col, "count"]).to_batches()

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for chunk in iter_text_chunks(batches):
            for values, counts in count_fn(
                split_words(chunk["text"], WHITESPACE_DELIMITED)
            ):
                buffer.append(pa.record_batch({key_col: values, "count": counts}))
                if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                    yield from combine(buffer)
                    buffer = []
        if buffer:
            yield from combine(buffer)

    partial = map_batches(
        docs.select("text"), count_partition, f"{key_col} {key_type}, count long"
    )
    total = partial.groupBy(key_col).agg(F.sum("count").alias("count"))
    return ScratchDir(docs.sparkSession, "counts").keep_and_release(total)


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest counts, using a histogram to avoid a sort."""
    bucket = floor(8 * log2("count"))
    total_rows, min_bucket = 0, math.inf
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        total_rows += n_rows
        if total_rows > limit:
            break
        min_bucket = bucket_id
    return counts.where(bucket >= min_bucket)


def _branch_depth(model: CorpusModel) -> int:
    return (model.order + 1) // 2


def _collect_upper_trie_counts(model: CorpusModel) -> list[ppm.Counts]:
    """Collect the trie's upper half: at most 257**3 grams, since none exceeds three symbols."""
    depth = _branch_depth(model)
    truncated_gram = col("gram").bitwiseAND(ppm.gram_mask(depth - 1)).alias("gram")
    table = (
        model.grams.groupBy(truncated_gram).agg(F.sum("count").alias("count")).toArrow()
    )
    grams = table["gram"].to_numpy()
    counts = table["count"].to_numpy()
    return [ppm.reduce_counts_to_order(level, grams, counts) for level in range(depth)]


def _compute_code_lengths(
    model: CorpusModel, upper_trie_bc: Broadcast, query_grams: DataFrame
) -> DataFrame:
    """Compute the code length, ``bits``, of each queried ``gram``, including unseen ones.

    Below the broadcast upper levels, contexts that share a suffix form an independent branch.
    Rows are partitioned by branch, and each task builds the trie a few branches at a time.
    """
    order, depth = model.order, _branch_depth(model)

    def score_branches(batches: Batches) -> Batches:
        for rows in rebatch_by_key(batches, "branch", _GRAMS_PER_TREE):
            grams, counts = rows["gram"].to_numpy(), rows["count"].to_numpy()
            is_train = counts > 0
            lower = [
                ppm.reduce_counts_to_order(k, grams[is_train], counts[is_train])
                for k in range(depth, order + 1)
            ]
            bits = ppm.ContextTree([*upper_trie_bc.value, *lower]).code_lengths(
                grams[~is_train]
            )
            yield pa.record_batch({"gram": grams[~is_train], "bits": bits})

    branch = shiftright("gram", ppm.SYMBOL_BITS).bitwiseAND(ppm.gram_mask(depth - 1))
    rows = (
        model.grams.unionByName(query_grams.select("gram", lit(0).alias("count")))
        .withColumn("branch", branch)
        .repartition("branch")
        .sortWithinPartitions("branch")
    )
    return map_batches(rows, score_branches, "gram long, bits double")
