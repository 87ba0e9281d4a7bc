"""Array routines for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def to_binary_array(texts: pa.Array) -> pa.Array:
    """Texts as UTF-8, with nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offsets at which the texts start and end."""
    texts = to_binary_array(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`buffers`."""
    parts = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, parts)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Each row of a byte matrix as one binary value."""
    count, width = matrix.shape
    return from_buffers(matrix.ravel(), np.arange(count + 1) * width).cast(pa.binary())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every element of such runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spread(begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate many ranges at once: for every member, the number of its range and its value."""
    offsets = sizes_to_offsets(sizes)
    owner = offsets_to_parent_indices(offsets)
    return owner, np.arange(offsets[-1]) + (begins - offsets[:-1])[owner]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit``, give or take one element."""
    for begin, end in pairwise(
        run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(begin, end)


def find_in_sorted(
    ordered: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted values a sorted array holds, and the places of those that it does."""
    places = np.searchsorted(ordered, wanted)
    held = places < len(ordered)
    held[held] = ordered[places[held]] == wanted[held]
    return held, places[held]


def group_into_lists(
    values: pa.Array | np.ndarray, owner: np.ndarray, count: int
) -> pa.Array:
    """One list for each of ``count`` owners, from values that are sorted by owner."""
    offsets = sizes_to_offsets(np.bincount(owner, minlength=count))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1
) -> Iterator[pa.Table]:
    """Cut batches that are sorted by ``key`` anew, between groups only and ``rows`` rows apart."""
    held: list[pa.RecordBatch] = []
    size, current = 0, None
    for batch in batches:
        keys, begin = batch[key].to_numpy(), 0
        for start in run_offsets(keys)[:-1].tolist():
            if keys[start] != current and size + start - begin >= rows:
                yield pa.Table.from_batches([*held, batch[begin:start]])
                held, size, begin = [], 0, start
            current = keys[start]
        held.append(batch[begin:])
        size += len(batch) - begin
    if size:
        yield pa.Table.from_batches(held)
