"""Exact substring deduplication: remove long repeated strings using a distributed suffix sort.

1. Suffixes (see :mod:`feedlake.llm.suffixes`) are range-partitioned by their leading bytes, using
   sampled splitters. Ranges stay balanced even if one passage makes up a third of the corpus,
   because a splitter can fall between its duplicates.
2. Each bucket is sorted with multikey quicksort, and adjacent suffixes are compared to find
   duplicates. A bucket that overflows with duplicates is sorted in chunks, so memory use depends
   only on its distinct strings.
3. Suffixes that share a prefix with a splitter may have a duplicate across the range boundary. They
   go through both steps again, this time partitioned by the bytes that precede them.
4. The few strings that match a splitter in both directions are compared in full.

Strings are always compared byte by byte. Hashing and sampling only affect partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from feedlake.llm.arrays import (
    to_binary_array,
    buffers,
    matrix_to_binary_array,
    run_offsets,
)
from feedlake.llm.documents import KEY, KEY_BYTES, join_results, select_key_and_text
from feedlake.llm.suffixes import (
    AHEAD,
    BEHIND,
    SuffixWindows,
    multikey_quicksort,
    sort_keys,
)
from feedlake.llm.tasks import Batches, map_batches, map_texts, iter_text_chunks
from feedlake.scaling.scratch import ScratchDir, materialize
from feedlake.scaling.sizes import WriteMetrics, shuffle_partitions

#: Caps the broadcast splitters at 7 MB. Beyond that, ranges are sharded by a hash of the prefix.
MAX_RANGES = 2**15

# Sampling error alone cannot explain a bucket that exceeds its target size by this factor.
_BUCKET_OVERFLOW_FACTOR = 2
_SAMPLES_PER_BUCKET = 128
_SAMPLES_PER_SPLITTER = 16
_SUFFIXES_PER_BATCH = 2**16

SuffixReader = Callable[[SuffixWindows, Batches], Iterator[np.ndarray]]


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_size: int = 2**15
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but
    never cross a document boundary. Duplicates are detected on the input, and all occurrences are
    removed. ``bucket_size`` is the number of suffixes that a task sorts at a time.

    Adds ``spans``, the maximal removed ranges as ``start`` and ``end`` byte offsets;
    ``kept_bytes``, the remaining bytes; and ``kept_text``, those bytes decoded without any partial
    characters at span boundaries. Null, empty and short texts have no spans, and a null gives an
    empty ``kept_text``. Duplicate rows count as separate occurrences and lose all their bytes. See
    :mod:`feedlake.llm` for the rules on ids and columns.
    """
    if not 16 <= min_bytes <= 4096:
        raise ValueError("min_bytes must be from 16 to 4096")
    windows = SuffixWindows(min_bytes)
    with ScratchDir(docs.sparkSession, "suffixes") as scratch:
        sorter = _SuffixSort(windows, bucket_size, scratch)
        forward_pass = sorter.run(
            select_key_and_text(docs), _read_suffixes_from_texts, AHEAD
        )
        backward_pass = sorter.run(
            _select_boundary_blocks(forward_pass), _read_suffixes_from_blocks, BEHIND
        )
        spans = (
            forward_pass.union(backward_pass)
            .filter(isnotnull(KEY))
            .drop("block")
            .union(
                _compare_boundary_suffixes(
                    windows, _select_boundary_blocks(backward_pass)
                )
            )
            .groupBy(KEY)
            .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
        )
        docs_with_spans = join_results(docs, materialize(spans))
    schema = (
        "spans array<struct<start:int,end:int>>, kept_bytes binary, kept_text string"
    )
    return map_texts(docs_with_spans, _cut, schema, "spans")


@dataclass(frozen=True)
class _Buckets:
    """Range partitioner over sorted splitters, with each range hashed into ``shards`` buckets."""

    splitters: np.ndarray
    shards: int

    def of(self, suffixes: np.ndarray, direction: str, prefix_bytes: int) -> np.ndarray:
        keys = sort_keys(suffixes, direction)
        string_dtype = f"S{keys.shape[1]}"
        splitters = self.splitters.reshape(-1, keys.shape[1]).view(string_dtype).ravel()
        range_ids = np.searchsorted(splitters, keys.view(string_dtype).ravel())
        prefixes = suffixes[AHEAD][:, :prefix_bytes].view("<u4").astype(np.int64)
        hashes = (prefixes * 31 ** np.arange(prefixes.shape[1])).sum(axis=1) % (
            2**31 - 1
        )
        return range_ids * self.shards + hashes % self.shards

    def splitters_around(self, bucket: int) -> np.ndarray:
        range_id = bucket // self.shards
        return self.splitters[max(range_id - 1, 0) : range_id + 1]


@dataclass(frozen=True)
class _SuffixSort:
    windows: SuffixWindows
    bucket_size: int
    scratch: ScratchDir

    def run(
        self, source: DataFrame, read_suffixes: SuffixReader, direction: str
    ) -> DataFrame:
        """Return rows with either a document's duplicate span or a ``block`` of boundary suffixes."""
        spark = source.sparkSession
        windows = self.windows
        capacity = _BUCKET_OVERFLOW_FACTOR * self.bucket_size
        buckets = spark.sparkContext.broadcast(
            self._choose_buckets(source, read_suffixes, direction)
        )

        def assign_buckets(batches: Batches) -> Batches:
            for suffixes in _batch_suffixes(read_suffixes(windows, batches)):
                bucket_ids = buckets.value.of(suffixes, direction, windows.lead)
                order = np.argsort(bucket_ids, kind="stable")
                offsets = run_offsets(bucket_ids[order])
                blocks = [
                    _compress_suffixes(suffixes[order[start:end]])
                    for start, end in pairwise(offsets)
                ]
                yield pa.record_batch(
                    {"bucket": bucket_ids[order[offsets[:-1]]], "block": blocks}
                )

        def search_buckets(batches: Batches) -> Batches:
            rows = (
                row for batch in batches for row in zip(batch["bucket"], batch["block"])
            )
            for bucket, bucket_rows in groupby(rows, lambda row: row[0].as_py()):
                chunks = _decompress_suffixes(
                    windows, (block for _, block in bucket_rows)
                )
                splitters = buckets.value.splitters_around(bucket)
                yield from _search_bucket(
                    windows, chunks, direction, splitters, capacity
                )

        partitioned = (
            map_batches(source, assign_buckets, "bucket long, block binary")
            .repartitionById(shuffle_partitions(spark), col("bucket").cast("int"))
            .sortWithinPartitions("bucket")
        )
        schema = f"{KEY} binary, start int, end int, block binary"
        return self.scratch.keep_and_release(
            map_batches(partitioned, search_buckets, schema)
        )

    def _choose_buckets(
        self, source: DataFrame, read_suffixes: SuffixReader, direction: str
    ) -> _Buckets:
        windows = self.windows
        stride = max(1, self.bucket_size // _SAMPLES_PER_BUCKET)

        def sample_sort_keys(batches: Batches) -> Batches:
            rng = np.random.default_rng(0)
            sampled_suffixes = (
                suffixes[rng.integers(stride, size=len(suffixes)) == 0]
                for suffixes in read_suffixes(windows, batches)
            )
            for suffixes in _batch_suffixes(sampled_suffixes):
                yield pa.record_batch(
                    {"sort_key": matrix_to_binary_array(sort_keys(suffixes, direction))}
                )

        metrics = WriteMetrics(
            map_batches(source, sample_sort_keys, "sort_key binary"), drawn=lit(1)
        )
        sample = self.scratch.keep(metrics.rows)
        sample_size = metrics["drawn"]
        required_buckets = math.ceil(sample_size * stride / self.bucket_size)
        parallelism = min(
            shuffle_partitions(source.sparkSession),
            sample_size // _SAMPLES_PER_SPLITTER,
        )
        num_ranges = min(max(required_buckets, parallelism), MAX_RANGES)
        if num_ranges < 2:
            return _Buckets(np.zeros(0, np.uint8), 1)
        fraction = min(1.0, _SAMPLES_PER_SPLITTER * MAX_RANGES / sample_size)
        subsample = (
            sample.sample(fraction=fraction, seed=0)
            .toArrow()["sort_key"]
            .combine_chunks()
        )
        keys = buffers(subsample)[0].reshape(len(subsample), -1)
        splitter_idx = multikey_quicksort(keys)[
            np.arange(1, num_ranges) * len(keys) // num_ranges
        ]
        return _Buckets(keys[splitter_idx], math.ceil(required_buckets / num_ranges))


def _search_bucket(
    windows: SuffixWindows,
    parts: Iterable[np.ndarray],
    direction: str,
    splitters: np.ndarray,
    room: int,
) -> Batches:
    """Search a streamed bucket, deduplicating the buffer whenever it exceeds ``room`` suffixes."""

    def to_span_batch(
        keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.RecordBatch:
        return _build_span_batch(
            keys, starts, ends, block=pa.nulls(len(keys), pa.binary())
        )

    buffered, size = [], 0
    for part in parts:
        buffered.append(part)
        size += len(part)
        if size > room:
            spans, distinct = windows.condense(np.concatenate(buffered))
            yield to_span_batch(*spans)
            buffered = [distinct]
            size = len(distinct)
            room = max(room, 2 * len(distinct))
    spans, boundary_suffixes = windows.search(
        np.concatenate(buffered), direction, splitters
    )
    yield (span_batch := to_span_batch(*spans))
    if len(boundary_suffixes):
        yield pa.RecordBatch.from_pylist(
            [{"block": _compress_suffixes(boundary_suffixes)}], span_batch.schema
        )


def _read_suffixes_from_texts(
    windows: SuffixWindows, batches: Batches
) -> Iterator[np.ndarray]:
    for docs in iter_text_chunks(batches):
        keys = buffers(docs[KEY])[0].reshape(-1, KEY_BYTES)
        yield from windows.suffixes(*buffers(docs["text"]), keys)


def _read_suffixes_from_blocks(
    windows: SuffixWindows, batches: Batches
) -> Iterator[np.ndarray]:
    return _decompress_suffixes(
        windows, (block for batch in batches for block in batch["block"])
    )


def _decompress_suffixes(
    windows: SuffixWindows, blocks: Iterable[pa.BinaryScalar]
) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    for block in blocks:
        yield np.frombuffer(decompressor.decompress(block.as_py()), windows.suffix_type)


def _compress_suffixes(suffixes: np.ndarray) -> bytes:
    return zstandard.compress(suffixes.tobytes(), level=2)


def _batch_suffixes(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer suffixes into batches large enough for each bucket's block to compress well."""
    buffered, size = [], 0
    for part in parts:
        buffered.append(part)
        size += len(part)
        if size >= _SUFFIXES_PER_BATCH:
            batch = np.concatenate(buffered)
            buffered = []
            size = 0
            yield batch
    if size:
        yield np.concatenate(buffered)


def _build_span_batch(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, **extra_columns: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            KEY: matrix_to_binary_array(keys),
            "start": starts,
            "end": ends,
            **extra_columns,
        }
    )


def _select_boundary_blocks(found: DataFrame) -> DataFrame:
    return found.filter(isnotnull("block")).select("block")


def _compare_boundary_suffixes(
    windows: SuffixWindows, boundary_blocks: DataFrame
) -> DataFrame:
    """Return the duplicate spans among boundary suffixes by comparing their full substrings.

    Equal substrings are shuffled to one task, but each bucket emits only a few of each, which
    limits skew.
    """

    def expand_substrings(batches: Batches) -> Batches:
        for suffixes in _batch_suffixes(_read_suffixes_from_blocks(windows, batches)):
            for keys, starts, window_bytes in windows.spelled_out(suffixes):
                yield _build_span_batch(
                    keys,
                    starts,
                    starts + windows.length,
                    bytes=matrix_to_binary_array(window_bytes),
                )

    substrings = map_batches(
        boundary_blocks,
        expand_substrings,
        f"{KEY} binary, start int, end int, bytes binary",
    )
    with_counts = substrings.withColumn(
        "copies", count("*").over(Window.partitionBy("bytes"))
    )
    return with_counts.filter("copies > 1").select(KEY, "start", "end")


def _cut(texts: pa.Array, found: pa.Array) -> dict[str, pa.Array]:
    """Merge each text's sorted spans where they overlap or touch, and remove them from the text."""
    spans, kept_bytes, kept_texts = [], [], []
    for text, raw_spans in zip(to_binary_array(texts).to_pylist(), found.to_pylist()):
        merged: list[dict[str, int]] = []
        for raw_span in raw_spans or ():
            if merged and raw_span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], raw_span["end"])
            else:
                merged.append(raw_span)
        bounds = [
            0,
            *(span[field] for span in merged for field in ("start", "end")),
            len(text),
        ]
        segments = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        spans.append(merged)
        kept_bytes.append(b"".join(segments))
        kept_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    return {
        "spans": pa.array(
            spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        ),
        "kept_bytes": pa.array(kept_bytes, pa.binary()),
        "kept_text": pa.array(kept_texts, pa.string()),
    }
