"""Typed loads that reject files or quarantine rows with invalid values instead of storing nulls."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count_distinct,
    expr,
    format_string,
    sort_array,
    struct,
)

from feedlake.operators.conform import (
    conform_valid_rows,
    conform_to_schema,
    find_invalid_values,
)
from feedlake.plans.staging import LoadReport, SplitFeed, split_typed
from feedlake.scaling.concurrency import map_concurrently
from feedlake.schemas import BANK_TABLES, FILE_KEY, LINE_KEY, TableSpec
from feedlake.sources.outline import Feed
from feedlake.sources.stores import TableStore, as_store

log = logging.getLogger(__name__)

FILE_CHECKS = "file_checks"
REFUSED_FILES = "refused_files"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class QuarantineReport(LoadReport):
    """Load report in which ``rows`` and ``quarantined`` add up to the feed's row counts."""

    quarantined: dict[str, int]


def load_strict(
    spark: SparkSession,
    feed: Feed | str,
    target: TableStore | str,
    tables: Sequence[TableSpec] = BANK_TABLES,
) -> LoadReport:
    """Check every file before the first write, and load only those without an unreadable value.

    The verdict on each file is stored as ``file_checks``, and the refused ones again as
    ``refused_files``, the list to send back to the source.
    """
    store = as_store(spark, target)
    with split_typed(spark, feed, tables) as split:
        checks = split.scratch.keep(_check_files(split, tables))
        rejected = checks.filter("NOT accepted")
        accepted = split.without_files(rejected)
        accepted.stage_minor_tables()
        outputs = {
            table.name: conform_to_schema(accepted.rows(table.name), table.schema)
            for table in accepted.with_rows(tables)
        }
        audit_tables = {FILE_CHECKS: checks, REFUSED_FILES: rejected}
        _overwrite_all(store, outputs | audit_tables, accepted.row_counts())
        return split.report(accepted.row_counts())


def load_with_quarantine(
    spark: SparkSession,
    feed: Feed | str,
    target: TableStore | str,
    tables: Sequence[TableSpec] = BANK_TABLES,
) -> QuarantineReport:
    """Load the good rows, and store each row with an unreadable value once in ``quarantine``.

    A quarantined row has its file, line number and text, a ``reason`` for people, and
    ``problems``, the same as a list of ``column_name``, ``data_type`` and ``raw_value``.
    """
    store = as_store(spark, target)
    with split_typed(spark, feed, tables) as split:
        invalid_rows = split.scratch.keep(_find_invalid_rows(split, tables))
        quarantined_counts = dict(invalid_rows.groupBy("table_name").count().collect())
        loaded_counts = {
            name: count - quarantined_counts.get(name, 0)
            for name, count in split.row_counts().items()
            if count > quarantined_counts.get(name, 0)
        }
        split.stage_minor_tables()
        outputs = {
            table.name: conform_valid_rows(split.rows(table.name), table.schema)
            for table in split.with_rows(tables)
            if table.name in loaded_counts
        }
        _overwrite_all(store, {**outputs, QUARANTINE: invalid_rows}, loaded_counts)
        log.info("Quarantined %s", quarantined_counts)
        return QuarantineReport(
            **vars(split.report(loaded_counts)), quarantined=quarantined_counts
        )


def _check_files(split: SplitFeed, tables: Sequence[TableSpec]) -> DataFrame:
    row_count = F.sum(expr("if(table_name IS NULL, 0, line_count)"))
    files = split.routed.groupBy(*FILE_KEY).agg(row_count.alias("row_count"))
    error_counts = (
        find_invalid_values(split.all_rows(), tables)
        .groupBy(*FILE_KEY)
        .agg(
            count_distinct("line_no").alias("bad_rows"),
            F.count("*").alias("bad_values"),
        )
    )
    return (
        files.join(error_counts, list(FILE_KEY), "left")
        .fillna(0, ["bad_rows", "bad_values"])
        .selectExpr("*", "bad_values = 0 AS accepted")
        .selectExpr("*", "if(accepted, row_count, 0) AS rows_stored")
    )


def _find_invalid_rows(split: SplitFeed, tables: Sequence[TableSpec]) -> DataFrame:
    """One row per line with unreadable values. Its lists are no longer than its table is wide."""
    problem = struct("column_name", "data_type", "raw_value")
    reason = format_string(
        "%s: '%s' is not a %s", "column_name", "raw_value", "data_type"
    )
    return (
        find_invalid_values(split.all_rows(), tables)
        .groupBy(*LINE_KEY, "table_name", "line_text")
        .agg(
            array_join(sort_array(collect_list(reason)), "; ").alias("reason"),
            sort_array(collect_list(problem)).alias("problems"),
        )
    )


def _overwrite_all(
    store: TableStore, tables: dict[str, DataFrame], expected_counts: dict[str, int]
) -> None:
    def write_table(name: str) -> None:
        store.overwrite(tables[name], name, expect=expected_counts.get(name))

    map_concurrently(store.spark, write_table, tables)
