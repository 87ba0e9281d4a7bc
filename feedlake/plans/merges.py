"""Merge incremental feeds and extracts into stored tables.

Every merge is idempotent and safe to rerun after an interruption. The tables are kept in a
:class:`~feedlake.sources.stores.SwapStore`, so the previous version stays readable until the
new one is complete. A small change to a large table writes only the changed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, struct

from feedlake.functions.constants import inline_table
from feedlake.operators.conform import conform_to_schema
from feedlake.operators.versions import max_row_per_key, find_new_rows, upsert
from feedlake.plans.staging import LoadReport, split_typed
from feedlake.scaling.concurrency import map_concurrently
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import ScratchDir
from feedlake.scaling.sizes import WriteMetrics, estimated_bytes
from feedlake.schemas import EXTRACT_ORDER, FILE_KEY, LINE_KEY, TableSpec
from feedlake.sources.outline import Feed
from feedlake.sources.stores import REWRITE_FRACTION, SwapStore, TableStore, as_store

#: Name suffix of the table that holds the rows appended by the latest merge.
INSERTED = "_inserted"


def merge_feed(
    spark: SparkSession,
    feed: Feed | str,
    target: SwapStore | str,
    *,
    upserted: Sequence[TableSpec] = (),
    appended: Sequence[TableSpec] = (),
    on_change: Callable[[TableSpec, DataFrame], None] = lambda table, df: None,
) -> LoadReport:
    """Merge a feed into stored tables, and report the number of ids merged or inserted per table.

    Rows are ordered by date, file name and line number, and rows with a null id are ignored. In an
    ``upserted`` table, such as accounts, the latest row per id replaces the existing rows and
    keeps its ``feed_date`` and ``file_name``. In an ``appended`` table, such as transactions,
    the first row per id is inserted unless the id already exists; see :func:`read_last_inserted`.
    ``on_change`` is called with each table and its upserted or inserted rows.
    """
    store = as_store(spark, target, SwapStore)
    with split_typed(spark, feed, [*upserted, *appended]) as split:

        def merge_table(table: TableSpec) -> int:
            df = conform_to_schema(split.rows(table.name), table.schema, LINE_KEY)
            if table in appended:
                inserted_count = _append_new_rows(store, table, df, split.scratch)
                on_change(table, read_last_inserted(store, table))
                return inserted_count
            latest = max_row_per_key(df, [table.key], LINE_KEY).drop("line_no")
            updates = split.scratch.keep_packed(latest).filter(isnotnull(table.key))
            upsert_table(
                store, table, updates.select(*table.columns, *FILE_KEY), FILE_KEY
            )
            on_change(table, updates)
            return updates.count()

        split.stage_minor_tables()
        tables_to_merge = [*appended, *split.with_rows(upserted)]
        counts = map_concurrently(spark, merge_table, tables_to_merge)
        return split.report(
            {table.name: n for table, n in zip(tables_to_merge, counts, strict=True)}
        )


def read_last_inserted(store: TableStore, table: TableSpec) -> DataFrame:
    """Read the rows appended by the latest merge, including ``feed_date`` and ``file_name``."""
    return store.read(table.name + INSERTED)


def apply_extracts(store: SwapStore, table: TableSpec, updates: DataFrame) -> None:
    """Upsert typed extract rows, keeping the latest per id by ``feed_date`` and ``update_no``."""
    upsert_table(
        store, table, updates.select(*table.columns, *EXTRACT_ORDER), EXTRACT_ORDER
    )


def upsert_table(
    store: SwapStore, table: TableSpec, updates: DataFrame, order_by: Sequence[str]
) -> None:
    """Apply :func:`feedlake.operators.versions.upsert` to a stored table, creating it if needed."""

    def apply_upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return upsert(existing, changes, table.key, order_by)

    merge_changes(store, table.name, updates, [table.key], apply_upsert)


def merge_changes(
    store: SwapStore,
    name: str,
    changes: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Update a table to ``merge_fn(existing, changes)``, which must handle each key independently.

    Size estimates decide between an incremental write and a full rewrite. Subsequent reads see
    the same merged result either way.
    """
    store.require_own(name)
    if not store.exists(name):
        store.overwrite(merge_fn(changes.limit(0), changes), name)
        return
    existing = store.read(name)
    if estimated_bytes(changes) >= REWRITE_FRACTION * estimated_bytes(existing):
        store.overwrite(merge_fn(existing, changes), name)
        return
    changed_keys = changes.select(*keys).distinct()
    merge_key = struct(*keys).alias("merge_key")
    matched = skew_join(
        existing.select("*", merge_key),
        changed_keys.select(merge_key),
        "merge_key",
        "left_semi",
    )
    store.amend(
        merge_fn(matched.drop("merge_key"), changes), name, replacing=changed_keys
    )


def read_or_empty(store: TableStore, table: TableSpec) -> DataFrame:
    """Read a table, or return an empty DataFrame with its declared schema if it does not exist."""
    if store.exists(table.name):
        return store.read(table.name)
    return inline_table(store.spark, [], table.schema)


def _append_new_rows(
    store: SwapStore, table: TableSpec, df: DataFrame, scratch: ScratchDir
) -> int:
    incoming = scratch.keep_packed(df)
    new_rows = find_new_rows(
        read_or_empty(store, table), incoming, table.key, LINE_KEY, scratch
    )
    metrics = WriteMetrics(new_rows.select(*table.columns, *FILE_KEY), inserted=lit(1))
    store.overwrite(metrics.rows, table.name + INSERTED)
    store.append(read_last_inserted(store, table).select(table.columns), table.name)
    return metrics["inserted"]
