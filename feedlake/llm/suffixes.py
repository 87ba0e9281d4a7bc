"""Minimizer-based suffix sampling, with sorting and duplicate detection within a bucket.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position of its
minimizer, the substring of :data:`PREFIX_BYTES` bytes with the lowest hash. Equal windows have
their anchor at the same offset, and adjacent windows usually share an anchor. It is therefore
enough to sort the suffixes that start at anchors, about one in 85, provided each one stores the
bytes of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedlake.llm.arrays import chunk_slices, spread
from feedlake.llm.documents import KEY_BYTES

PREFIX_BYTES = 32
#: The two directions in which a suffix can be read from its anchor.
AHEAD, BEHIND = "ahead", "behind"

_CHUNK_BYTES = 2**16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class SuffixWindows:
    """Extracts and compares sampled suffixes for windows of a fixed ``length``."""

    length: int

    @cached_property
    def lead(self) -> int:
        """The prefix length in bytes available in every suffix: a power of two, at least 8."""
        return min(PREFIX_BYTES, max(8, 2 ** (self.length.bit_length() - 2)))

    @cached_property
    def reach(self) -> int:
        """The maximum distance in bytes from the start of a window to its anchor."""
        return self.length - self.lead

    @cached_property
    def suffix_type(self) -> np.dtype:
        """The structured dtype of a suffix record.

        A record represents the windows that start ``near`` to ``far`` bytes before ``anchor``.
        ``ahead`` holds their bytes from the anchor onward, and ``behind`` the preceding bytes in
        reverse. Both are zero-padded. Periodic text produces runs of identical suffixes; only the
        first is kept, with the end offset of the last stored in ``periodic_end``.
        """
        return np.dtype(
            [
                (AHEAD, np.uint8, (_align_to_8_bytes(self.length),)),
                (BEHIND, np.uint8, (_align_to_8_bytes(self.reach),)),
                ("key", np.uint8, (KEY_BYTES,)),
                ("anchor", np.int32),
                ("near", np.int16),
                ("far", np.int16),
                ("periodic_end", np.int32),
            ]
        )

    def suffixes(
        self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the sampled suffixes of concatenated texts. Each window belongs to exactly one.

        Long texts are chunked relative to their own start. A text's suffixes therefore do not
        depend on adjacent texts, and a retried task assigns them to the same buckets.
        """
        sizes = np.diff(offsets)
        chunk_text_idx, chunk_numbers = spread(
            np.zeros_like(sizes), -(-sizes // _CHUNK_BYTES)
        )
        chunk_offsets = np.append(
            offsets[chunk_text_idx] + chunk_numbers * _CHUNK_BYTES, len(data)
        )
        start_limits = offsets[chunk_text_idx + 1] - self.length + 1
        padding = self.suffix_type.itemsize
        padded = np.pad(data, padding)
        for batch_slice in chunk_slices(np.diff(chunk_offsets), _CHUNK_BYTES):
            start = chunk_offsets[batch_slice.start]
            end = chunk_offsets[batch_slice.stop]
            anchors = self._anchors(
                padded[padding + start : padding + end + self.length - 1]
            )
            anchor_changes = start + np.flatnonzero(
                np.diff(anchors, prepend=-1, append=-1)
            )
            bounds = np.unique(
                np.concatenate(
                    [
                        anchor_changes,
                        chunk_offsets[batch_slice],
                        start_limits[batch_slice],
                    ]
                ).clip(start, end)
            )
            chunk_idx = np.searchsorted(chunk_offsets, bounds[:-1], "right") - 1
            in_text = bounds[:-1] < start_limits[chunk_idx]
            first_start = bounds[:-1][in_text]
            last_start = bounds[1:][in_text] - 1
            chunk_idx = chunk_idx[in_text]
            text_idx = chunk_text_idx[chunk_idx]
            anchor_pos = start + anchors[first_start - start]

            records = np.zeros(len(first_start), self.suffix_type)
            records["key"], records["anchor"] = (
                keys[text_idx],
                anchor_pos - offsets[text_idx],
            )
            records["near"], records["far"] = (
                anchor_pos - last_start,
                anchor_pos - first_start,
            )
            _copy_padded_slices(
                records[AHEAD],
                padded,
                padding + anchor_pos,
                self.length - records["near"],
            )
            _copy_padded_slices(
                records[BEHIND],
                padded[::-1],
                len(padded) - padding - anchor_pos,
                records["far"],
            )
            yield self._without_periods(records, chunk_idx)

    def search(
        self, bucket: np.ndarray, direction: str, splitters: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Find duplicate windows in a bucket of suffixes range-partitioned by ``direction``.

        Returns the keys, starts and ends of the duplicate spans, and the *boundary* suffixes: one
        for each distinct window whose bytes in that direction are a prefix of one of the bucket's
        splitters. Only those windows can have a duplicate in another bucket.
        """
        bucket = bucket[multikey_quicksort(bucket[AHEAD])]
        adjacent_lcp = _adjacent_prefix_lengths(bucket[AHEAD])
        matches_adjacent = (
            np.maximum(adjacent_lcp, np.roll(adjacent_lcp, -1))
            >= self.length - bucket["far"]
        )
        splitter_lcp = np.full(len(bucket), -1)
        for splitter in splitters:
            splitter_lcp = np.maximum(
                splitter_lcp, _common_prefix_lengths(bucket[direction], splitter)
            )
        min_lcp = self.length - bucket["far"] if direction == AHEAD else bucket["near"]
        is_candidate = matches_adjacent | (splitter_lcp >= min_lcp)

        duplicates, boundary_suffixes = self._compare(
            bucket[is_candidate], direction, splitter_lcp[is_candidate]
        )
        return self._spans(duplicates, bucket), boundary_suffixes

    def condense(self, suffixes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return a partial bucket's spans, as in :meth:`search`, and a suffix per distinct window.

        The deduplicated suffixes can replace the input when the rest of the bucket is searched.
        """
        sorted_suffixes = suffixes[multikey_quicksort(suffixes[AHEAD])]
        duplicates, distinct = self._compare(
            sorted_suffixes, AHEAD, np.full(len(sorted_suffixes), self.length)
        )
        return self._spans(duplicates, sorted_suffixes), distinct

    def spelled_out(self, suffixes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Expand suffixes into their windows, yielding document keys, start offsets and bytes."""
        for anchor_offset in range(self.reach + 1):
            selected = suffixes[
                (suffixes["near"] <= anchor_offset) & (anchor_offset <= suffixes["far"])
            ]
            parts = [
                selected[BEHIND][:, :anchor_offset][:, ::-1],
                selected[AHEAD][:, : self.length - anchor_offset],
            ]
            yield selected["key"], selected["anchor"] - anchor_offset, np.hstack(parts)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of every window in ``data``, taking the leftmost on hash ties."""
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _GOLDEN_RATIO
        width = 8
        while width < self.lead:
            mixed = hashes[:-width] ^ (hashes[:-width] >> 29)
            hashes = (mixed + hashes[width:]) * _GOLDEN_RATIO
            width = 2 * width
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, self.reach + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        return (minimizers & _LOW_32_BITS_MASK).view(np.int64)

    def _ends(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes["anchor"] - suffixes["near"] + self.length

    def _spans(self, duplicates: np.ndarray, suffixes: np.ndarray) -> list[np.ndarray]:
        periodic = suffixes[suffixes["periodic_end"] > 0]
        span_suffixes = np.concatenate([duplicates, periodic])
        ends = np.concatenate([self._ends(duplicates), periodic["periodic_end"]])
        return [
            span_suffixes["key"],
            span_suffixes["anchor"] - span_suffixes["far"],
            ends,
        ]

    def _without_periods(
        self, suffixes: np.ndarray, chunk_idx: np.ndarray
    ) -> np.ndarray:
        duplicate_idx = 1 + np.flatnonzero(np.diff(chunk_idx) == 0)
        for field in ("near", "far", AHEAD, BEHIND):
            is_equal = (
                suffixes[field][duplicate_idx] == suffixes[field][duplicate_idx - 1]
            )
            duplicate_idx = duplicate_idx[
                is_equal if is_equal.ndim == 1 else is_equal.all(axis=1)
            ]
        if not len(duplicate_idx):
            return suffixes
        run_first = np.delete(np.arange(len(suffixes)), duplicate_idx)
        run_last = np.append(run_first[1:], len(suffixes)) - 1
        suffixes["periodic_end"][run_first] = np.where(
            run_last > run_first, self._ends(suffixes)[run_last], 0
        )
        return suffixes[run_first]

    def _compare(
        self, sorted_suffixes: np.ndarray, direction: str, splitter_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes with duplicate windows, and the boundary suffixes.

        Two windows are equal if their suffixes fall in the same run in both the forward and the
        backward sort order. A run ends where the longest common prefix (LCP) is too short.
        """
        backward_order = multikey_quicksort(sorted_suffixes[BEHIND])
        backward_rank = np.argsort(backward_order)
        lcp_ahead = _adjacent_prefix_lengths(sorted_suffixes[AHEAD])
        lcp_behind = _adjacent_prefix_lengths(sorted_suffixes[BEHIND][backward_order])
        near = sorted_suffixes["near"].copy()
        far = sorted_suffixes["far"].copy()
        is_duplicate, is_boundary = np.zeros(
            (2, self.reach + 1, len(sorted_suffixes)), bool
        )
        for anchor_offset in range(self.reach + 1):
            min_lcp = {AHEAD: self.length - anchor_offset, BEHIND: anchor_offset}
            suffix_idx = np.flatnonzero(
                (near <= anchor_offset) & (anchor_offset <= far)
            )
            run_ahead = np.cumsum(lcp_ahead < min_lcp[AHEAD])[suffix_idx]
            run_behind = np.cumsum(lcp_behind < min_lcp[BEHIND])[
                backward_rank[suffix_idx]
            ]
            windows = np.unique_all(run_ahead << 32 | run_behind)
            is_duplicate[anchor_offset, suffix_idx] = (
                windows.counts[windows.inverse_indices] > 1
            )
            distinct_idx = suffix_idx[windows.indices]
            is_boundary[anchor_offset, distinct_idx] = (
                splitter_lcp[distinct_idx] >= min_lcp[direction]
            )
        return _trim_to_selected_windows(
            sorted_suffixes, is_duplicate
        ), _trim_to_selected_windows(sorted_suffixes, is_boundary)


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort a byte matrix's rows, following Bentley and Sedgewick (1997).

    Each partition is split three ways on one 8-byte word, and only rows equal to the pivot advance
    to the next word. Each step is vectorized across all unsorted partitions.
    """
    words = strings.view(">u8")
    order = np.arange(len(strings))
    starts, sizes, depths = np.array([[0], [len(strings)], [0]])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < words.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_idx, positions = spread(starts, sizes)
        rows = order[positions]
        keys = words[rows, depths[partition_idx]]
        pivots = words[order[starts + rng.integers(sizes)], depths][partition_idx]
        child_idx = 3 * partition_idx + (keys >= pivots) + (keys > pivots)
        order[positions] = np.sort(child_idx << 32 | rows) & _LOW_32_BITS_MASK
        child_sizes = np.bincount(child_idx, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + child_sizes.cumsum(axis=1) - child_sizes).ravel()
        sizes = child_sizes.ravel()
        depths = (depths[:, None] + (0, 1, 0)).ravel()
    return order


def sort_keys(suffixes: np.ndarray, direction: str) -> np.ndarray:
    """Build range-partitioning keys, using the document key and anchor position as tiebreakers."""
    anchor_bytes = suffixes["anchor"].astype(">u4").view(np.uint8).reshape(-1, 4)
    return np.hstack([suffixes[direction], suffixes["key"], anchor_bytes])


def _align_to_8_bytes(size: int) -> int:
    return -(-size // 8) * 8


def _copy_padded_slices(
    target: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> None:
    width = target.shape[1]
    mask = np.arange(width, dtype=sizes.dtype) < sizes[:, None]
    np.multiply(
        sliding_window_view(data, width)[starts], mask.view(np.uint8), out=target
    )


def _common_prefix_lengths(strings: np.ndarray, others: np.ndarray) -> np.ndarray:
    mismatches = strings != others[..., : strings.shape[1]]
    first_idx = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(first_idx)), first_idx], first_idx, strings.shape[1]
    )


def _adjacent_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    lengths = np.full(len(strings), -1, np.int16)
    lengths[1:] = _common_prefix_lengths(strings[1:], strings[:-1])
    return lengths


def _trim_to_selected_windows(
    suffixes: np.ndarray, window_mask: np.ndarray
) -> np.ndarray:
    """Return the suffixes with a selected window, narrowed to the range of those windows."""
    has_window = window_mask.any(axis=0)
    trimmed = suffixes[has_window]
    window_mask = window_mask[:, has_window]
    trimmed["near"], trimmed["far"] = window_mask.argmax(axis=0), len(
        window_mask
    ) - 1 - window_mask[::-1].argmax(axis=0)
    return trimmed
