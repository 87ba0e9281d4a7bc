"""Deduplicate rows by key and merge incoming rows into existing data.

Deduplication uses aggregates rather than ranking windows. Each task partially aggregates its rows
before the shuffle, so a key with millions of duplicates does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from feedlake.scaling.joins import split_by_bloom_filter, skew_join
from feedlake.scaling.scratch import ScratchDir
from feedlake.scaling.sizes import fits_one_task

_ID_RANGE_BITS = 20


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, then the other columns, nulls lowest."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum row per key by ``order_by``, then the other columns, nulls lowest."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null id and keep the maximum row for each remaining id."""
    return max_row_per_key(df.filter(isnotnull(key)), [key])


def distinct_by_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the distinct rows, shuffling the other columns as one 64-bit hash.

    If ``columns`` includes an id, hash collisions only matter between rows with the same id.
    """
    other_columns = [name for name in df.columns if name not in columns]
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(lit(0), *other_columns, *map(isnull, other_columns))
    return df.select(*columns, row_hash).distinct().select(*columns)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *other_columns)).alias("winner")
    )
    return deduplicated.select(*keys, "winner.*").select(df.columns)


def upsert(
    existing: DataFrame, updates: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Replace each id's existing rows with its latest update, or insert it if the id is new.

    ``order_by`` names the columns of ``updates`` that determine the latest row. They are kept in
    the result (null for rows never updated) so that a late-arriving update cannot overwrite a
    newer one. This makes the upsert idempotent and independent of how updates are batched.
    The update wins ties, so a corrected file can be resent under the same name. Updates with a
    null id are ignored, and ids with no update keep their existing rows.
    """
    candidates = updates.filter(isnotnull(key)).withColumn("is_update", lit(True))
    update_ids = candidates.select(key).distinct()
    if order_by[0] in existing.columns:
        previously_updated = existing.filter(isnotnull(order_by[0])).join(
            update_ids, key, "left_semi"
        )
        candidates = candidates.unionByName(
            previously_updated, allowMissingColumns=True
        )
    unchanged = skew_join(existing, update_ids, key, "left_anti")
    latest = max_row_per_key(candidates, [key], [*order_by, "is_update"]).drop(
        "is_update"
    )
    return unchanged.unionByName(latest, allowMissingColumns=True)


def find_new_rows(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    order_by: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Return the first incoming row, by ``order_by``, for each non-null id not in ``existing``.

    The id column is shuffled on its own to find duplicate or existing ids. Full rows are shuffled
    only for those ids and Bloom filter false positives. ``incoming`` is scanned several times.
    """
    incoming = incoming.filter(isnotnull(key))
    existing_ids = (
        prune_by_id_range(existing, incoming, key)
        .select(key, lit(True).alias("is_stored"))
        .distinct()
    )
    incoming_ids = incoming.groupBy(key).agg((count("*") > 1).alias("is_repeated"))
    conflicting_ids = scratch.keep(
        incoming_ids.join(existing_ids, key, "left").filter("is_repeated OR is_stored")
    )
    possible_conflicts, conflict_free = split_by_bloom_filter(
        incoming, conflicting_ids.select(key)
    )
    first_rows = min_row_per_key(possible_conflicts, [key], order_by)
    return conflict_free.unionByName(
        first_rows.join(conflicting_ids.filter("is_stored"), key, "left_anti")
    )


def prune_by_id_range(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return a superset of the existing rows whose id matches an incoming id (null-safe).

    Ids increase over time and incoming rows are mostly recent, so file statistics let the scan skip
    most of a large table. In case a few old ids widen the range, it is also split into at most
    about a million buckets, and only rows in buckets with an incoming id reach the shuffle.
    """
    min_id, max_id, has_null = incoming.agg(
        F.min(key), F.max(key), bool_or(isnull(key))
    ).first()
    in_range = lit(False) if min_id is None else col(key).between(min_id, max_id)
    candidates = existing.filter(in_range | isnull(key) if has_null else in_range)
    if not isinstance(min_id, int) or fits_one_task(existing):
        return candidates
    bucket = shiftright(key, max(0, (max_id - min_id).bit_length() - _ID_RANGE_BITS))
    incoming_buckets = incoming.select(bucket.alias("arriving_part")).distinct()
    return candidates.join(
        broadcast(incoming_buckets), equal_null(bucket, "arriving_part"), "left_semi"
    )
