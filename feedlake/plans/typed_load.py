"""Typed load: overwrite the declared tables with the contents of the feed files.

In every variant, a table with no incoming rows is skipped and keeps its existing data. ``feed`` is
a path to text files or a ``Feed``; ``target`` is a table store or a directory.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from feedlake.files import Folder
from feedlake.functions.constants import inline_table
from feedlake.operators.conform import conform_to_schema, find_invalid_values
from feedlake.plans.staging import LoadReport, SplitFeed, split_typed
from feedlake.scaling.concurrency import map_concurrently
from feedlake.schemas import BANK_TABLES, FILE_KEY, TableSpec, get_table_spec
from feedlake.sources.outline import Feed
from feedlake.sources.stores import TableStore, as_store

_RELOAD_LOG_SCHEMA = "feed_date date, table_name string, outcome string, source_date date, row_count bigint"


class InvalidValueError(ValueError):
    """Raised when a feed value cannot be cast to its declared type."""


def load_typed(
    spark: SparkSession,
    feed: Feed | str,
    target: TableStore | str,
    tables: Sequence[TableSpec] = BANK_TABLES,
    *,
    on_error: Literal["null", "fail"] = "null",
    with_source: bool = False,
) -> LoadReport:
    """Overwrite each declared table with its rows from all files. The load is idempotent.

    An invalid value becomes null or, with ``on_error="fail"``, fails the load before any
    table is written. ``with_source`` adds the ``feed_date`` and ``file_name`` lineage columns.
    """
    if on_error not in ("null", "fail"):
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    store = as_store(spark, target)
    with split_typed(spark, feed, tables) as split:
        if on_error == "fail":
            _validate_values(split, tables)

        def write_table(table: TableSpec) -> None:
            lineage_cols = FILE_KEY if with_source else ()
            df = conform_to_schema(split.rows(table.name), table.schema, lineage_cols)
            store.overwrite(df, table.name, expect=split.row_counts()[table.name])

        split.stage_minor_tables()
        map_concurrently(spark, write_table, split.with_rows(tables))
        return split.report()


def load_section(
    spark: SparkSession,
    feed: Feed | str,
    target: TableStore | str,
    section: str,
    tables: Sequence[TableSpec] = BANK_TABLES,
) -> LoadReport:
    """Overwrite the table for a single feed section, including lineage columns."""
    return load_typed(
        spark, feed, target, [get_table_spec(section, tables)], with_source=True
    )


def load_resumable(
    spark: SparkSession,
    feed: Feed | str,
    target: TableStore | str,
    checkpoint_dir: str,
    tables: Sequence[TableSpec] = BANK_TABLES,
    *,
    max_tables: int | None = None,
) -> LoadReport:
    """Run a typed load that can resume after any interruption. Includes lineage columns.

    Completed tables are recorded in ``checkpoint_dir``. A restart skips them and overwrites the
    rest. The checkpoint is tied to one feed and target; reusing it for another raises an error.
    ``max_tables`` limits the tables written per run, so a load can span maintenance windows.
    """
    store = as_store(spark, target)
    journal = Folder(spark, checkpoint_dir)
    pending = [table for table in tables if not journal.exists(f"{table.name}.done")]
    with split_typed(spark, feed, pending) as split:
        _claim_journal(journal, f"feed {split.feed.identity()} into {store.address()}")
        counts = split.row_counts()

        def load_and_checkpoint(table: TableSpec) -> None:
            if table.name in counts:
                df = conform_to_schema(split.rows(table.name), table.schema, FILE_KEY)
                store.overwrite(df, table.name, expect=counts[table.name])
            journal.create(f"{table.name}.done", f"{counts.get(table.name, 0)} rows\n")

        batch = split.with_rows(pending)[:max_tables]
        if len(batch) > 1:
            split.stage_minor_tables()
        map_concurrently(
            spark,
            load_and_checkpoint,
            batch + [t for t in pending if t.name not in counts],
        )
        return split.report({table.name: counts[table.name] for table in batch})


def reload_daily(
    spark: SparkSession,
    feed: Feed | str,
    target: TableStore | str,
    tables: Sequence[TableSpec] = BANK_TABLES,
) -> DataFrame:
    """Load each delivery into the same tables in date order and return the load log.

    The log has one row per delivery and table: the outcome (``replaced``, ``kept`` or ``absent``)
    and the source delivery and row count of the table's data at that point. The feed is split
    once for all deliveries, and the tables are loaded concurrently.
    """
    store = as_store(spark, target)
    with split_typed(spark, feed, tables) as split:
        split.stage_by_delivery()
        by_size = split.largest_first(tables)
        logs = map_concurrently(
            spark, lambda table: list(_reload_table(split, store, table)), by_size
        )
    return inline_table(
        spark, [entry for log in logs for entry in log], _RELOAD_LOG_SCHEMA
    )


def _claim_journal(journal: Folder, load_id: str) -> None:
    if not journal.exists("load"):
        journal.create("load", load_id)
    elif (existing_id := journal.read_text("load")) != load_id:
        raise ValueError(
            f"{journal.path} holds the progress of {existing_id}, not of {load_id}"
        )


def _reload_table(
    split: SplitFeed, store: TableStore, table: TableSpec
) -> Iterator[tuple]:
    exists = store.exists(table.name)
    row_count = store.read(table.name).count() if exists else 0
    source_date: datetime.date | None = None
    for delivery in split.deliveries():
        outcome = "kept" if exists else "absent"
        if incoming_count := split.row_counts(delivery).get(table.name):
            df = conform_to_schema(split.rows(table.name, delivery), table.schema)
            store.overwrite(df, table.name, expect=incoming_count)
            outcome = "replaced"
            exists = True
            source_date = delivery
            row_count = incoming_count
        yield delivery, table.name, outcome, source_date, row_count


def _validate_values(split: SplitFeed, tables: Sequence[TableSpec]) -> None:
    if bad := find_invalid_values(split.all_rows(), tables).first():
        raise InvalidValueError(
            f"{bad.raw_value!r} in line {bad.line_no} of {bad.file_name} of {bad.feed_date} cannot"
            f" be read as {bad.table_name}.{bad.column_name}, a {bad.data_type}."
            " Nothing was written."
        )
