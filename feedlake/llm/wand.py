"""An inverted index with block-max WAND search (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from feedlake.llm.arrays import sizes_to_offsets, offsets_to_parent_indices, run_offsets

POSTINGS_PER_BLOCK = 8

_LOW_32_BITS_MASK = 2**32 - 1


class BlockMaxIndex:
    """Posting lists that map term ids to item ids, with an integer impact score per posting.

    An item's score for a query is the sum of its impacts for the query's terms.
    """

    def __init__(self, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray):
        # Each posting list ends with a sentinel, larger than any item id, at which cursors stop.
        self._beyond = int(items.max()) + 1
        all_terms = np.arange(terms.max() + 1)
        self._keys = np.append(
            self._key(terms, items), self._key(all_terms, self._beyond)
        )
        order = np.argsort(self._keys)
        self._keys = self._keys[order]
        self._impacts = np.append(impacts, np.zeros_like(all_terms))[order]
        self._terms, self._items = np.divmod(self._keys, self._beyond + 1)

        self._heads = run_offsets(self._terms)[:-1]
        self._list_max = np.maximum.reduceat(self._impacts, self._heads)[self._terms]
        list_positions = np.arange(len(order)) - self._heads[self._terms]
        block_offsets = np.append(
            np.flatnonzero(list_positions % POSTINGS_PER_BLOCK == 0), len(order)
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_offsets[:-1])[
            offsets_to_parent_indices(block_offsets)
        ]
        self._block_last = self._items[block_offsets[1:] - 1][
            offsets_to_parent_indices(block_offsets)
        ]
        # A cursor packs its query id and its posting's rank by item, so one sort orders all cursors.
        self._by_rank = np.argsort(self._items, kind="stable")
        self._ranks = np.argsort(self._by_rank)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, item) pairs that score at least ``threshold``, which must be positive.

        ``queries`` and ``terms`` are parallel arrays that pair each query id with its distinct
        terms. All queries advance in lockstep.
        """
        results = [(np.zeros(0, np.int64),) * 2]
        postings = self._heads[terms]
        while len(queries):
            cursors = np.sort(queries << 32 | self._ranks[postings])
            queries = cursors >> 32
            postings = self._by_rank[cursors & _LOW_32_BITS_MASK]
            queries, postings, hits = self._step(queries, postings, threshold)
            results.append(hits)
        return tuple(map(np.concatenate, zip(*results)))

    def _step(self, queries: np.ndarray, postings: np.ndarray, threshold: int) -> tuple:
        """Evaluate each query's *pivot*, the first item whose upper bound reaches the threshold."""
        query_offsets = run_offsets(queries)
        items = self._items[postings]
        upper_bounds = sizes_to_offsets(self._list_max[postings])
        pivot_idx = (
            np.searchsorted(upper_bounds, upper_bounds[query_offsets[:-1]] + threshold)
            - 1
        )
        pivots = np.where(
            pivot_idx < query_offsets[1:],
            items[np.minimum(pivot_idx, len(items) - 1)],
            -1,
        )
        cursor_pivots = np.repeat(pivots, np.diff(query_offsets))
        leading_idx = np.flatnonzero(items <= cursor_pivots)
        group_offsets = run_offsets(queries[leading_idx])
        first_idx = leading_idx[group_offsets[:-1]]
        next_idx = leading_idx[group_offsets[1:] - 1] + 1
        query_ends = query_offsets[1:][pivots >= 0]
        pivots = pivots[pivots >= 0]

        advanced = self._seek(postings[leading_idx], cursor_pivots[leading_idx])
        is_candidate = (
            np.add.reduceat(self._block_max[advanced], group_offsets[:-1]) >= threshold
        )
        group_ids = offsets_to_parent_indices(group_offsets)
        match_idx = np.flatnonzero(
            is_candidate[group_ids]
            & (self._items[advanced] == cursor_pivots[leading_idx])
        )
        is_hit = (
            np.bincount(
                group_ids[match_idx], self._impacts[advanced[match_idx]], len(pivots)
            )
            >= threshold
        )

        # If the block maxima sum to less than the threshold, skip all items until one of those
        # blocks ends or the next posting list's cursor is reached.
        next_list = np.where(
            next_idx < query_ends,
            items[np.minimum(next_idx, len(items) - 1)],
            self._beyond,
        )
        next_block = (
            np.minimum.reduceat(self._block_last[advanced], group_offsets[:-1]) + 1
        )
        targets = np.where(is_candidate, pivots + 1, np.minimum(next_block, next_list))
        postings[leading_idx] = self._seek(advanced, targets[group_ids])
        is_active = (cursor_pivots >= 0) & (self._items[postings] < self._beyond)
        return (
            queries[is_active],
            postings[is_active],
            (queries[first_idx[is_hit]], pivots[is_hit]),
        )

    def _seek(self, postings: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first posting at or after its target; most need one step."""
        postings = postings + (self._items[postings] < targets)
        pending_idx = np.flatnonzero(self._items[postings] < targets)
        target_keys = self._key(
            self._terms[postings[pending_idx]], targets[pending_idx]
        )
        postings[pending_idx] = np.searchsorted(self._keys, target_keys)
        return postings

    def _key(self, terms: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return terms * (self._beyond + 1) + items
