"""Near-duplicate detection using 64-bit SimHash fingerprints and an anchor-point similarity join.

The join follows Afrati et al., "Fuzzy Joins Using MapReduce" (2012). The anchors are the codewords
of a Hamming code with covering radius 1, so every fingerprint has a *home* anchor at most one bit
away. Each fingerprint probes every anchor within that radius plus the distance threshold, and is
compared with the at most 64 fingerprints that have it as their home anchor. No match is missed, and
because fingerprints are deduplicated first, no single anchor can become a hot key.

A threshold of 2 takes about 680 probes per fingerprint. Anchors are bucketed by their leading bits
into *zones*, each handled by one task, so a fingerprint is shuffled once per zone rather than once
per probe. Skewed zones are salted with a hash of the anchor.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    row_number,
    struct,
)

from feedlake.functions.text import quoted, unique_column_name
from feedlake.llm.arrays import (
    find_in_sorted,
    sizes_to_offsets,
    chunk_slices,
    run_offsets,
    spread,
    rebatch_by_key,
)
from feedlake.llm.documents import KEY, join_results, document_key
from feedlake.llm.tasks import Batches, map_batches, map_texts
from feedlake.llm.words import WHITESPACE_DELIMITED, split_words
from feedlake.scaling.graphs import connected_components
from feedlake.scaling.joins import split_by_bloom_filter, skew_join
from feedlake.scaling.scratch import ScratchDir, materialize
from feedlake.scaling.sizes import WriteMetrics, shuffle_partitions

FINGERPRINT_BITS = 64
HASH_SEED = 42
COVERING_RADIUS = 1

_MIN_BUCKET_BITS = 8
_FINGERPRINTS_PER_BUCKET = 2**13
_VISITS_PER_ZONE = 2**25
_MAX_SKEWED_BUCKETS = 2**16
_SHINGLES_PER_BATCH = 2**15
_PROBES_PER_BATCH = 2**17


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add each document's ``fingerprint``, as a long, and the ``component_id`` of its group.

    Texts are lowercased (A to Z) and split on ASCII whitespace. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half the shingles, so a tie gives 0. A text shorter than a
    shingle counts as one shingle. Texts without words, including nulls, have fingerprint 0 and
    therefore share a group.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Each group is a
    connected component of matches, identified by its lowest document id, or null if all its ids are
    null. Duplicate rows share a group. See :mod:`feedlake.llm` for the rules on ids and columns.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    components = groups.select(
        KEY, "fingerprint", col("leader.doc_id").alias("component_id")
    )
    return join_results(docs, components.distinct())


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group, with its original columns.

    The row with the lowest id is kept, with nulls ordered last and ties broken by row content.
    When fewer than about 10**8 rows are dropped, a Bloom filter lets most others skip the shuffle.
    """
    key_col = unique_column_name("key", docs)
    rank_col = unique_column_name("place", docs)
    groups = _assign_groups(docs, shingle_words, max_distance).select(
        col(KEY).alias(key_col), (col(KEY) == col(f"leader.{KEY}")).alias("leads")
    )
    duplicate_keys = materialize(
        groups.groupBy(key_col, "leads").count().where("NOT leads OR count > 1")
    )
    candidates, non_candidates = split_by_bloom_filter(
        docs.withColumn(key_col, document_key()), duplicate_keys.select(key_col)
    )
    false_positives = skew_join(
        candidates,
        duplicate_keys.select(key_col),
        key_col,
        "left_anti",
        keys_like=groups,
    )
    unique_docs = non_candidates.union(false_positives)

    duplicate_leader_keys = duplicate_keys.where("leads").select(key_col)
    if duplicate_leader_keys.isEmpty():
        return unique_docs.drop(key_col)
    tiebreaker = struct(
        *[quoted(name) for name in docs.columns if name != "text"]
    ).cast("string")
    deduplicated_leaders = (
        skew_join(
            candidates,
            materialize(duplicate_leader_keys),
            key_col,
            "left_semi",
            keys_like=groups,
        )
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
        )
        .where(col(rank_col) == 1)
    )
    return unique_docs.union(deduplicated_leaders.drop(rank_col)).drop(key_col)


def build_fingerprint_edges(
    fingerprints: DataFrame, count: int, max_distance: int = 2
) -> DataFrame:
    """Return ``(high, low)`` edges spanning each component of matching distinct fingerprints.

    ``count`` is the approximate number of fingerprints. Each task reduces the matches it finds to
    a forest with the same connected components.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError(
            "max_distance must be from 0 to 3: each bit multiplies the visits by 15"
        )
    zone_bits = max(_MIN_BUCKET_BITS, (count // _FINGERPRINTS_PER_BUCKET).bit_length())
    radius = COVERING_RADIUS + max_distance
    distinct_fingerprints = fingerprints.select("fingerprint")
    skewed_zones = _find_skewed_buckets(distinct_fingerprints, radius, zone_bits)

    def replicate(batches: Batches) -> Batches:
        anchors = _anchors(radius, zone_bits)
        for batch in batches:
            shuffle_keys, replicas = anchors.places_to_visit(
                batch["fingerprint"].to_numpy(), skewed_zones
            )
            order = np.argsort(shuffle_keys)
            offsets = run_offsets(shuffle_keys[order])
            replica_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), replicas[order]
            )
            yield pa.record_batch(
                {"place": shuffle_keys[order[offsets[:-1]]], "visitors": replica_lists}
            )

    def find_edges(batches: Batches) -> Batches:
        anchors = _anchors(radius, zone_bits)
        for rows in rebatch_by_key(batches, "place"):
            zone = rows["place"][0].as_py() % 2**zone_bits
            replica_lists = rows["visitors"]
            high, low = anchors.compare(
                zone, pc.list_flatten(replica_lists).to_numpy(), max_distance
            )
            yield pa.record_batch({"high": high, "low": low})

    replicated = map_batches(
        distinct_fingerprints, replicate, "place long, visitors array<long>"
    )
    partitioned = replicated.repartition(
        shuffle_partitions(replicated.sparkSession), "place"
    )
    return map_batches(
        partitioned.sortWithinPartitions("place"), find_edges, "high long, low long"
    )


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text in a chunk."""
    words = split_words(texts, WHITESPACE_DELIMITED)
    word_counts = words.per_text()
    joined = words.joined.tobytes()
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    text_idx, first_word = spread(words.offsets[:-1], shingle_counts)
    starts = words.starts[first_word]
    ends = words.starts[first_word + shingle_widths[text_idx]] - 1

    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for offset in range(0, len(text_idx), _SHINGLES_PER_BATCH):
        chunk = slice(offset, offset + _SHINGLES_PER_BATCH)
        shingles = [
            joined[s:e] for s, e in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        run_starts = run_offsets(text_idx[chunk])[:-1]
        # Sum four 16-bit counters at once as a uint64. A chunk is too small to overflow them.
        sums = np.add.reduceat(bits.astype(np.uint16).view(np.uint64), run_starts)
        bit_counts[text_idx[chunk][run_starts]] += sums.view(np.uint16)
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None])
        .view(">i8")
        .astype(np.int64)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, fingerprint and ``leader`` (its group's canonical id and key)."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    hashed = map_texts(
        docs.select(document_key(), "doc_id", "text"),
        lambda texts: {"fingerprint": compute_simhashes(texts, shingle_words)},
        "fingerprint long",
    )
    with ScratchDir(docs.sparkSession, "simhash") as scratch:
        doc_fingerprints = scratch.keep(hashed.drop("text"))
        leader_expr = F.min(
            struct(isnull("doc_id").alias("last"), "doc_id", KEY)
        ).alias("leader")
        metrics = WriteMetrics(
            doc_fingerprints.groupBy("fingerprint").agg(leader_expr), distinct=lit(1)
        )
        distinct_fingerprints = scratch.keep(metrics.rows)

        edges = build_fingerprint_edges(
            distinct_fingerprints, metrics["distinct"], max_distance
        )
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
        with_roots = scratch.keep(
            distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )
        leaders = with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
        with_leaders = skew_join(with_roots.drop("leader"), leaders, "root").drop(
            "root"
        )
        return materialize(
            skew_join(doc_fingerprints.drop("doc_id"), with_leaders, "fingerprint")
        )


def _find_skewed_buckets(
    fingerprints: DataFrame, radius: int, zone_bits: int
) -> np.ndarray:
    """Return a two-row array: the sorted ids of the most skewed zones, and their salt counts."""

    def count_probes(batches: Batches) -> Batches:
        for batch in batches:
            zones, counts = _anchors(radius, zone_bits).visits(
                batch["fingerprint"].to_numpy()
            )
            yield pa.record_batch({"zone": zones, "visits": counts})

    probe_counts = map_batches(fingerprints, count_probes, "zone long, visits double")
    salt_counts = probe_counts.groupBy("zone").agg(
        ceil(F.sum("visits") / _VISITS_PER_ZONE).alias("parts")
    )
    most_skewed = (
        salt_counts.where("parts > 1").orderBy(desc("parts")).limit(_MAX_SKEWED_BUCKETS)
    )
    return np.array(sorted(most_skewed.collect()), np.int64).reshape(-1, 2).T.copy()


class _Anchors:
    """Lookup of anchors, the 64-bit words whose set bit positions XOR to zero.

    That XOR is a word's *syndrome*. Flipping bits of a fingerprint gives an anchor if and only if
    the flip mask has the same syndrome as the fingerprint. All masks of up to ``radius`` bits are
    therefore precomputed and indexed by *route*: their syndrome and the zone bits they flip.
    """

    def __init__(self, radius: int, zone_bits: int):
        self._zone_bits = zone_bits
        bits = [1 << position for position in range(FINGERPRINT_BITS)]
        mask_values = (
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        )
        flip_masks = np.fromiter(mask_values, np.uint64).view(np.int64)
        routes = _syndromes(flip_masks) << zone_bits | self._zones(flip_masks)
        self._flips = flip_masks[np.argsort(routes)]
        self._routes, self._sizes = np.unique(routes, return_counts=True)
        self._begins = sizes_to_offsets(self._sizes)
        self._by_syndrome = np.searchsorted(
            self._routes, np.arange(FINGERPRINT_BITS + 1) << zone_bits
        )

    def visits(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the zones that the fingerprints probe and the probe count for each."""
        _, route_idx, zones = self._routes_of(fingerprints)
        unique_zones, inverse = np.unique(zones, return_inverse=True)
        return unique_zones, np.bincount(inverse, self._sizes[route_idx])

    def places_to_visit(
        self, fingerprints: np.ndarray, crowded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of shuffle keys and the fingerprints that probe their anchors.

        A shuffle key is a zone id. The skewed zones in ``crowded`` get a salt in the higher bits.
        """
        fingerprint_idx, route_idx, zones = self._routes_of(fingerprints)
        is_skewed, skewed_idx = find_in_sorted(crowded[0], zones)
        shuffle_keys = [zones[~is_skewed]]
        replica_indices = [fingerprint_idx[~is_skewed]]
        fingerprint_idx = fingerprint_idx[is_skewed]
        route_idx = route_idx[is_skewed]
        salt_counts = crowded[1][skewed_idx]
        for chunk in chunk_slices(self._sizes[route_idx], _PROBES_PER_BATCH):
            pair_idx, flip_idx = spread(
                self._begins[route_idx[chunk]], self._sizes[route_idx[chunk]]
            )
            anchors = (
                fingerprints[fingerprint_idx[chunk][pair_idx]] ^ self._flips[flip_idx]
            )
            salts = (
                pd.util.hash_array(anchors).view(np.int64)
                % salt_counts[chunk][pair_idx]
            )
            _, unique_idx = np.unique(pair_idx << 32 | salts, return_index=True)
            shuffle_keys.append(
                salts[unique_idx] << self._zone_bits | self._zones(anchors[unique_idx])
            )
            replica_indices.append(fingerprint_idx[chunk][pair_idx[unique_idx]])
        return (
            np.concatenate(shuffle_keys),
            fingerprints[np.concatenate(replica_indices)],
        )

    def compare(
        self, zone: int, visitors: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match fingerprints at a zone's anchors and return edges to each component's minimum."""
        visitors = np.sort(visitors)
        syndromes = _syndromes(visitors)
        home_anchors = visitors ^ np.where(syndromes > 0, 1 << syndromes, 0)
        build_rows = np.flatnonzero(self._zones(home_anchors) == zone)
        build_rows = build_rows[np.argsort(home_anchors[build_rows])]
        group_offsets = run_offsets(home_anchors[build_rows])
        anchor_lookup = pd.Index(home_anchors[build_rows][group_offsets[:-1]])
        group_sizes = np.diff(group_offsets)

        route_keys = syndromes << self._zone_bits | self._zones(visitors) ^ zone
        route_idx = np.searchsorted(self._routes, route_keys)
        parents = np.arange(len(visitors))
        for chunk in chunk_slices(self._sizes[route_idx], _PROBES_PER_BATCH):
            probe_rows, flip_idx = spread(
                self._begins[route_idx[chunk]], self._sizes[route_idx[chunk]]
            )
            anchor_idx = anchor_lookup.get_indexer(
                visitors[chunk][probe_rows] ^ self._flips[flip_idx]
            )
            probe_rows = probe_rows[anchor_idx >= 0] + chunk.start
            anchor_idx = anchor_idx[anchor_idx >= 0]
            for subchunk in chunk_slices(group_sizes[anchor_idx], _PROBES_PER_BATCH):
                probe_idx, build_idx = spread(
                    group_offsets[anchor_idx[subchunk]],
                    group_sizes[anchor_idx[subchunk]],
                )
                left = probe_rows[subchunk][probe_idx]
                right = build_rows[build_idx]
                is_match = _popcount(visitors[left] ^ visitors[right]) <= max_distance
                _union_sets(parents, left[is_match], right[is_match])
        non_roots = np.flatnonzero(parents != np.arange(len(parents)))
        return visitors[non_roots], visitors[_find_roots(parents, non_roots)]

    def _routes_of(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint index, route index and target zone per fingerprint-route pair."""
        syndromes = _syndromes(fingerprints)
        fingerprint_idx, route_idx = spread(
            self._by_syndrome[syndromes], np.diff(self._by_syndrome)[syndromes]
        )
        zone_flips = self._routes[route_idx] % (1 << self._zone_bits)
        return (
            fingerprint_idx,
            route_idx,
            self._zones(fingerprints)[fingerprint_idx] ^ zone_flips,
        )

    def _zones(self, values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) >> (FINGERPRINT_BITS - self._zone_bits)).view(
            np.int64
        )


@cache
def _anchors(radius: int, zone_bits: int) -> _Anchors:
    return _Anchors(radius, zone_bits)


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _syndromes(values: np.ndarray) -> np.ndarray:
    syndromes = np.zeros(len(values), np.int64)
    for bit in range(6):
        parity_mask = sum(
            1 << position for position in range(FINGERPRINT_BITS) if position >> bit & 1
        )
        syndromes |= (_popcount(values.view(np.uint64) & parity_mask) & 1) << bit
    return syndromes


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find the root of each node in a union-find forest, using path halving."""
    while ((node_parents := parents[nodes]) != nodes).any():
        parents[nodes] = parents[node_parents]
        nodes = parents[nodes]
    return nodes


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = np.minimum(left, right), np.maximum(left, right)
        left, right = left[left < right], right[left < right]
        np.minimum.at(parents, right, left)
