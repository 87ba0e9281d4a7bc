"""Delivery checks for field counts, row volume, timeliness and consistency with stored rows."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    date_diff,
    equal_null,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from feedlake.functions.constants import typed_literal
from feedlake.functions.fields import split_delimited
from feedlake.functions.money import cash_flow_aggregates
from feedlake.functions.times import day_of
from feedlake.operators.conform import conform_to_schema
from feedlake.operators.sections import route_typed, typed_rows
from feedlake.operators.versions import (
    min_row_per_key,
    prune_by_id_range,
    deduplicate_by_id,
)
from feedlake.scaling.joins import skew_join
from feedlake.schemas import BANK_TABLES, FILE_KEY, LINE_KEY, TRANSACTIONS, TableSpec
from feedlake.sources.outline import Feed


def ragged_rows(feed: Feed, tables: Sequence[TableSpec] = BANK_TABLES) -> DataFrame:
    """Count rows with too few or too many fields per file and table, with the first such line.

    The typed load silently pads short rows and truncates long ones. ``lost_values`` counts the
    non-blank truncated fields, which usually indicate that an unquoted pipe shifted the values.
    """
    widths = typed_literal(
        {table.name: len(table.columns) for table in tables}, "map<string, int>"
    )
    parsed = feed.spread(typed_rows(feed, tables)).withColumns(
        {
            "fields": split_delimited(col("line_text")),
            "width": widths[col("table_name")],
        }
    )
    is_short = expr("size(fields) < width")
    is_long = expr("size(fields) > width")
    truncated = expr(
        "filter(slice(fields, width + 1, size(fields)), field -> trim(field) <> '')"
    )
    return (
        parsed.groupBy(*FILE_KEY, "table_name")
        .agg(
            count_if(is_short).alias("short_rows"),
            count_if(is_long).alias("long_rows"),
            F.sum(when(is_long, size(truncated)).otherwise(0)).alias("lost_values"),
            F.min(when(is_short | is_long, col("line_no"))).alias("first_line"),
        )
        .filter(isnotnull("first_line"))
    )


def compute_delivery_volumes(
    feed: Feed,
    tables: Sequence[TableSpec] = BANK_TABLES,
    until: datetime.date | None = None,
    lookback: int = 7,
    min_history: int = 3,
    factor: float = 2,
) -> DataFrame:
    """Count each table's rows per day from the first delivery to the last, or to a later ``until``.

    This catches missing files, which footer checks cannot. ``usual_rows`` is the median of the
    previous ``lookback`` deliveries received. ``outcome`` is ``missing`` if rows were expected but
    none arrived, ``low`` or ``high`` if the count is more than ``factor`` times below or above the
    median, and ``ok`` otherwise. An initial load is not a representative baseline, so a delivery
    with fewer than ``min_history`` prior deliveries is labelled ``first``.
    """
    table_names = typed_literal([table.name for table in tables], "array<string>")
    counts = feed.scratch.keep(
        route_typed(feed, tables)
        .groupBy("feed_date", "table_name")
        .agg(F.sum("line_count"))
    ).toDF("feed_date", "table_name", "row_count")
    date_range = sequence(F.min("feed_date"), greatest(F.max("feed_date"), lit(until)))
    delivery_dates = counts.select("feed_date", lit(True).alias("came")).distinct()
    volumes = (
        counts.agg(date_range.alias("days"))
        .select(explode("days").alias("feed_date"))
        .withColumn("table_name", explode(table_names))
        .join(counts, ["feed_date", "table_name"], "left")
        .join(delivery_dates, "feed_date", "left")
        .fillna({"row_count": 0, "came": False})
    )
    window = Window.partitionBy("table_name").orderBy("feed_date")
    row_count = col("row_count")
    baseline = col("usual_rows")
    prior_counts = collect_list(when(col("came"), row_count))
    prior_counts = prior_counts.over(window.rowsBetween(Window.unboundedPreceding, -1))
    median_sql = "(get(recent, int((size(recent) - 1) / 2)) + get(recent, int(size(recent) / 2))) / 2"
    outcome = (
        when(col("came") & (size("recent") < min_history), "first")
        .when((row_count == 0) & (baseline > 0), "missing")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return (
        volumes.withColumn(
            "recent", sort_array(F.slice(reverse(prior_counts), 1, lookback))
        )
        .withColumn("usual_rows", expr(median_sql))
        .select(
            "feed_date", "table_name", row_count, baseline, outcome.alias("outcome")
        )
    )


def compute_posting_delays(feed: Feed) -> DataFrame:
    """Aggregate each delivery's transactions by currency and ``age_days``, their age on delivery.

    The maximum age shows how far back the delivery affects statements and balances. The age is
    null for transactions without a parseable timestamp.
    """
    rows = feed.spread(typed_rows(feed, [TRANSACTIONS]))
    age = date_diff("feed_date", day_of("transactiondatetime")).alias("age_days")
    transactions = conform_to_schema(rows, TRANSACTIONS.schema, ["feed_date"])
    return transactions.groupBy("feed_date", age, "currency").agg(
        *cash_flow_aggregates()
    )


def find_ignored_corrections(
    feed: Feed, stored: DataFrame, table: TableSpec
) -> DataFrame:
    """Find feed rows that an insert-only merge drops although they differ from the retained row.

    An exact duplicate is harmless, but a row with different values is a lost correction.
    ``kept_from`` is ``stored`` if the id already exists, in which case its greatest stored row is
    compared. Otherwise it is ``feed``, and the id's first feed row is compared.
    """
    key, *value_cols = table.columns
    rows = conform_to_schema(
        feed.spread(typed_rows(feed, [table])), table.schema, LINE_KEY
    )
    incoming = feed.scratch.keep(rows).filter(isnotnull(key))
    existing = deduplicate_by_id(
        prune_by_id_range(stored, incoming, key).select(table.columns), key
    )
    # Stored rows take precedence because their line key is null and nulls sort first.
    first_rows = min_row_per_key(incoming.unionByName(existing, True), [key], LINE_KEY)
    retained = first_rows.select(
        key,
        struct(*value_cols).alias("kept"),
        when(isnull("line_no"), "stored").otherwise("feed").alias("kept_from"),
    )
    changed_cols = [
        when(~equal_null(name, f"kept.{name}"), name) for name in value_cols
    ]
    return (
        skew_join(incoming, retained, key)
        .select(
            *LINE_KEY,
            key,
            "kept_from",
            concat_ws(",", *changed_cols).alias("changed_columns"),
        )
        .filter("changed_columns <> ''")
    )
