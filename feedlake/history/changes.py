"""Row versioning and change detection.

A key's versions are its stored row followed by one update per extract that contains it. Rows are
first deduplicated to those versions with an aggregation, so the size of each window partition is
bounded by the number of extract dates, however many times the key was sent.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    equal_null,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField, TimestampNTZType

from feedlake.functions.constants import inline_table
from feedlake.functions.times import format_timestamp
from feedlake.operators.versions import max_row_per_key
from feedlake.schemas import EXTRACT_ORDER, TableSpec

_CHANGE_SCHEMA = "struct<feed_date date, previous_date date, change_kind string, changed_columns string>"


def build_versions(
    stored: DataFrame | None, updates: DataFrame, table: TableSpec
) -> DataFrame:
    """Return one table row per key and ``feed_date``, which is null for the stored row.

    Duplicate stored rows resolve to the greatest row, and updates on the same date to the one
    with the highest ``update_no``. Rows with a null key are dropped.
    """
    df = updates.select(*table.columns, *EXTRACT_ORDER)
    if stored is not None:
        df = df.unionByName(stored.select(table.columns), allowMissingColumns=True)
    keyed_df = df.filter(isnotnull(table.key))
    return max_row_per_key(keyed_df, [table.key, "feed_date"], ["update_no"]).drop(
        "update_no"
    )


def history(versions: DataFrame, key: str, tracked_columns: Sequence[str]) -> DataFrame:
    """Build the SCD Type 2 history of ``tracked_columns`` from :func:`build_versions` output.

    Versions that change no tracked column are dropped. The rest get a ``version_no`` and are
    valid from ``valid_from`` (inclusive, null for the stored row) to ``valid_to`` (exclusive,
    null if ``is_current``).
    """
    version_window = Window.partitionBy(key).orderBy("feed_date")
    state = struct(*tracked_columns)
    flagged = versions.withColumn(
        "changed", ~state.eqNullSafe(lag(state).over(version_window))
    )
    valid_to = lead("feed_date").over(version_window)
    return flagged.filter("changed").select(
        key,
        *tracked_columns,
        row_number().over(version_window).alias("version_no"),
        col("feed_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def build_change_log(versions: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per field changed between versions, with old and new values as strings."""
    fields = table.schema.fields[1:]
    version_window = Window.partitionBy(table.key).orderBy("feed_date")
    previous_row = lag(struct(*table.columns)).over(version_window)

    def diff_field(field: StructField) -> Column:
        old = col("before")[field.name]
        new = col(field.name)
        entry = struct(
            lit(field.name).alias("column_name"),
            _format_as_string(old, field.dataType).alias("old_value"),
            _format_as_string(new, field.dataType).alias("new_value"),
        )
        return when(~old.eqNullSafe(new), entry)

    return (
        versions.withColumn("before", previous_row)
        .filter(isnotnull("before"))
        .select(table.key, "feed_date", inline(array(*map(diff_field, fields))))
        .filter(isnotnull("column_name"))
    )


def compare_daily_extracts(updates: DataFrame, table: TableSpec) -> DataFrame:
    """Diff consecutive extracts, labelling each key ``new``, ``absent``, ``changed`` or ``same``.

    Extracts are partial, so ``absent`` does not mean deleted.
    """
    dates = get_extract_dates(updates.filter(isnotnull(table.key)))
    calendar = inline_table(
        updates.sparkSession,
        zip([None, *dates], dates, [*dates[1:], None], strict=False),
        "previous_date date, feed_date date, next_date date",
    )
    version_window = Window.partitionBy(table.key).orderBy("feed_date")
    window_columns = {
        "before": lag(struct(*table.columns, "feed_date")).over(version_window),
        "seen_again": lead("feed_date").over(version_window),
    }
    versions = build_versions(None, updates, table).withColumns(window_columns)

    in_previous = col("before.feed_date").eqNullSafe(col("previous_date"))
    differences = [
        when(~equal_null(name, f"before.{name}"), name) for name in table.columns
    ]
    changed_columns = when(in_previous, concat_ws(",", *differences)).otherwise("")
    kind = (
        when(~in_previous, "new")
        .when(changed_columns == "", "same")
        .otherwise("changed")
    )
    current_entry = struct("feed_date", "previous_date", kind, changed_columns)
    absent_entry = struct("next_date", "feed_date", lit("absent"), lit(""))
    entries = array(
        when(isnotnull("previous_date"), current_entry.cast(_CHANGE_SCHEMA)),
        when(~equal_null("seen_again", "next_date"), absent_entry.cast(_CHANGE_SCHEMA)),
    )
    return (
        versions.join(broadcast(calendar), "feed_date")
        .select(table.key, inline(entries))
        .filter(isnotnull("change_kind"))
        .select(
            "feed_date", table.key, "previous_date", "change_kind", "changed_columns"
        )
    )


def get_extract_dates(updates: DataFrame) -> list[datetime.date]:
    """Return the distinct extract dates in ascending order."""
    return sorted(
        row.feed_date for row in updates.select("feed_date").distinct().collect()
    )


def _format_as_string(value: Column, data_type: DataType) -> Column:
    return (
        format_timestamp(value)
        if data_type == TimestampNTZType()
        else value.cast("string")
    )
