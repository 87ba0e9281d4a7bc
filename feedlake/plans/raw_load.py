"""Raw load: append each feed section to a bronze table named after it.

Column names come from the section header and types are inferred, so no schema has to be declared.
Each row also records its source in ``_feed_date`` and ``_file_name``. If a section has no header,
its first row is read as column names, so dirty data could add columns indefinitely. Once a table
is wide, new sparse columns are therefore stored in the ``_other_values`` map.

Externally created tables keep their schema, and values are matched to their columns by name,
case-insensitively. ``feed`` is a path to text files or a ``Feed``; ``target`` is a store or a
directory for a ``BronzeStore``.
"""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import MapType, StructField, StructType

from feedlake.functions.constants import inline_table, union_all
from feedlake.functions.inference import INFERRED_TYPES, common_type
from feedlake.operators.conform import cast_columns
from feedlake.operators.records import (
    select_by_header,
    cast_to_table_schema,
    infer_column_types,
)
from feedlake.plans.checked_load import QuarantineReport
from feedlake.plans.staging import LoadReport, SplitFeed, split_raw
from feedlake.scaling.concurrency import map_concurrently, run_concurrently
from feedlake.schemas import DATE, FILE_KEY, TEXT, extend_schema
from feedlake.sources.bronze import BronzeStore
from feedlake.sources.outline import Feed
from feedlake.sources.stores import TableStore, as_store

SOURCE_COLUMNS = ("_feed_date", "_file_name")
SOURCE_FIELDS = tuple(map(StructField, SOURCE_COLUMNS, (DATE, TEXT)))
OVERFLOW_FIELD = StructField("_other_values", MapType(TEXT, TEXT))

# Tables below the width threshold accept any new column. Wider tables only accept columns that
# meet the minimum fill ratio in a load, up to a cap that bounds what is collected to the driver.
_WIDE_TABLE_THRESHOLD = 24
_MIN_FILL_RATIO = 0.01
_MAX_COLUMNS = 999

_RESERVED_FIELDS = {field.name: field for field in (*SOURCE_FIELDS, OVERFLOW_FIELD)}
_APPEND_LOG_SCHEMA = "feed_date date, table_name string, rows_added bigint, rows_stored bigint, created boolean"
_REJECTED_SCHEMA = (
    "feed_date date, file_name string, line_no bigint, table_name string, line_text string,"
    " reason string"
)


class SchemaChangeError(ValueError):
    """Raised when a feed needs a new column or a wider type in a table with a fixed schema."""


def load_raw(
    spark: SparkSession,
    feed: Feed | str,
    target: TableStore | str,
    *,
    load_id: str | None = None,
    quarantine: str | None = None,
) -> LoadReport:
    """Append each section's rows to its table, creating any missing tables.

    Loading a feed twice duplicates its rows, unless both runs write to a ``BronzeStore`` with the
    same ``load_id``. ``BronzeStore`` also supports schema evolution. With any other store, a schema
    change fails the load before anything is written. A row that does not match the schema of an
    externally created table also fails the load, unless ``quarantine`` names a table to which
    such rows are appended with their rejection reason.
    """
    store = as_store(spark, target, BronzeStore)
    if load_id is not None and not isinstance(store, BronzeStore):
        raise ValueError(
            "Only a BronzeStore can recognise a repeated load by its load_id"
        )
    append_kwargs = {} if load_id is None else {"load_id": load_id}
    with split_raw(spark, feed) as split:
        external_schemas = _get_external_schemas(split, store)
        infer = partial(_infer_columns, split, external_schemas)
        inferred, _ = run_concurrently(spark, infer, split.stage_minor_tables)
        rejected, rejected_counts = _find_rejected_rows(
            split, external_schemas, allowed=quarantine is not None
        )
        counts = dict(Counter(split.row_counts()) - Counter(rejected_counts))
        table_dfs = map_concurrently(
            spark,
            lambda name: _prepare_append_rows(split, store, name, inferred),
            counts,
        )

        def append_table(name: str, df: DataFrame) -> None:
            store.append(df, name, expect=counts[name], **append_kwargs)

        map_concurrently(
            spark,
            lambda table: append_table(*table),
            zip(counts, table_dfs, strict=True),
        )
        if quarantine is None:
            return split.report()
        store.append(rejected, quarantine, **append_kwargs)
        return QuarantineReport(
            **vars(split.report(counts)), quarantined=rejected_counts
        )


def append_daily(
    spark: SparkSession, feed: Feed | str, target: TableStore | str
) -> DataFrame:
    """Append each delivery in date order, as if it had been loaded on its feed date.

    Returns one row per delivery and table that received rows: the number of rows added, the
    resulting row count, and whether the append created the table. The feed is split once for all
    deliveries, and the tables are processed concurrently.
    """
    store = as_store(spark, target, BronzeStore)
    with split_raw(spark, feed) as split:
        external_schemas = _get_external_schemas(split, store)
        infer = partial(_infer_columns, split, external_schemas, by_delivery=True)
        inferred, _ = run_concurrently(spark, infer, split.stage_by_delivery)
        _find_rejected_rows(split, external_schemas, allowed=False)

        def append_deliveries(name: str) -> Iterator[tuple]:
            exists = store.exists(name)
            rows_stored = store.read(name).count() if exists else 0
            for delivery in split.deliveries():
                if rows_added := split.row_counts(delivery).get(name):
                    store.append(
                        _prepare_append_rows(split, store, name, inferred, delivery),
                        name,
                        rows_added,
                    )
                    rows_stored += rows_added
                    yield delivery, name, rows_added, rows_stored, not exists
                    exists = True

        logs = map_concurrently(
            spark, lambda name: list(append_deliveries(name)), split.row_counts()
        )
    return inline_table(
        spark, [entry for log in logs for entry in log], _APPEND_LOG_SCHEMA
    )


def get_feed_fields(schema: StructType) -> dict[str, StructField]:
    """Return a bronze table's non-reserved fields, keyed by their exact header name."""
    return {
        field.metadata.get("header", field.name): field
        for field in schema
        if field.name not in _RESERVED_FIELDS
    }


def _is_external_table(schema: StructType | None) -> bool:
    return schema is not None and not {*SOURCE_COLUMNS} <= {*schema.names}


def _get_external_schemas(split: SplitFeed, store: TableStore) -> dict[str, StructType]:
    """Return the schemas of externally created tables that receive rows from the feed."""
    schemas = {name: store.schema(name) for name in split.row_counts()}
    return {
        name: schema for name, schema in schemas.items() if _is_external_table(schema)
    }


def _find_rejected_rows(
    split: SplitFeed, foreign: dict[str, StructType], allowed: bool
) -> tuple[DataFrame, dict[str, int]]:
    """Return rows that violate the external schemas in ``foreign``, and their count per table.

    Raises ``SchemaChangeError`` if any row is rejected and ``allowed`` is false.
    """
    *line_cols, reason_col = StructType.fromDDL(_REJECTED_SCHEMA).names
    rejected_dfs = [
        cast_to_table_schema(split.rows(name), schema, line_cols)
        .filter(col(reason_col) != "")
        .drop("values")
        for name, schema in foreign.items()
    ]
    rejected = union_all(split.scratch.spark, rejected_dfs, _REJECTED_SCHEMA)
    if not foreign:
        return rejected, {}
    rejected = split.scratch.keep(rejected)
    if not allowed and (row := rejected.first()):
        raise SchemaChangeError(
            f"Table {row.table_name!r} cannot take line {row.line_no} of {row.file_name}:"
            f" {row.reason}"
        )
    return rejected, dict(rejected.groupBy("table_name").count().collect())


def _infer_columns(
    split: SplitFeed, foreign: dict[str, StructType], by_delivery: bool = False
) -> dict[tuple, list[Row]]:
    """Infer types for the ``_MAX_COLUMNS + 1`` most populated columns of each non-external table.

    Results are keyed by ``(table, delivery)``, where delivery is None unless ``by_delivery``.
    """
    group_cols = ["table_name", "feed_date"] if by_delivery else ["table_name"]
    window = Window.partitionBy(group_cols).orderBy(
        desc("value_count"), "place", "column_name"
    )
    rows = split.all_rows().filter(~col("table_name").isin(*foreign))
    ranked = infer_column_types(rows, group_cols[1:]).withColumn(
        "rank", row_number().over(window)
    )
    columns = defaultdict(list)
    for column in ranked.filter(col("rank") <= _MAX_COLUMNS + 1).collect():
        columns[column.table_name, column.feed_date if by_delivery else None].append(
            column
        )
    return columns


def _prepare_append_rows(
    split: SplitFeed,
    store: TableStore,
    name: str,
    inferred: dict[tuple, list[Row]],
    delivery: datetime.date | None = None,
) -> DataFrame:
    """Return a table's incoming rows conformed to the target schema, ready to append."""
    df = split.rows(name, delivery)
    stored_schema = store.schema(name)
    if _is_external_table(stored_schema):
        valid_df = cast_to_table_schema(df, stored_schema).filter("reason = ''")
        return valid_df.select("values.*").toDF(*stored_schema.names)
    schema = _evolve_schema(
        stored_schema, inferred[name, delivery], split.row_counts(delivery)[name]
    )
    if (
        stored_schema is not None
        and schema != stored_schema
        and not store.evolves_schemas
    ):
        changed_cols = [
            field.name for field in schema if field not in stored_schema.fields
        ]
        raise SchemaChangeError(
            f"Table {name!r} cannot take the feed's columns {changed_cols}"
        )
    return _conform_to_bronze(df, schema)


def _evolve_schema(
    stored_schema: StructType | None, incoming_cols: Sequence[Row], row_count: int
) -> StructType:
    """Return the table schema with columns added and types widened to fit the incoming data."""
    fields = list(SOURCE_FIELDS if stored_schema is None else stored_schema)
    existing_fields = get_feed_fields(StructType(fields))
    new_cols = []
    for column in sorted(incoming_cols, key=lambda column: column.rank):
        is_sparse = column.value_count < _MIN_FILL_RATIO * row_count
        if existing := existing_fields.get(column.column_name):
            if column.value_count:
                widened_type = common_type(
                    existing.dataType, INFERRED_TYPES[column.data_type]
                )
                widened_field = StructField(
                    existing.name, widened_type, existing.nullable, existing.metadata
                )
                fields[fields.index(existing)] = widened_field
        elif len(existing_fields) + len(new_cols) < (
            _WIDE_TABLE_THRESHOLD if is_sparse else _MAX_COLUMNS
        ):
            sort_last = is_sparse and column.value_count > 0
            new_cols.append(
                (
                    sort_last,
                    column.place,
                    column.column_name,
                    INFERRED_TYPES[column.data_type],
                )
            )
        elif OVERFLOW_FIELD not in fields:
            fields.append(OVERFLOW_FIELD)
    for *_, header, data_type in sorted(new_cols):
        unique_name = _unique_column_name(header, [*_RESERVED_FIELDS.values(), *fields])
        fields.append(StructField(unique_name, data_type, metadata={"header": header}))
    return StructType(fields)


def _unique_column_name(header: str, fields: Sequence[StructField]) -> str:
    """Return the header name, with a numeric suffix if it is empty or in use (ignoring case)."""
    used_names = {"", *(field.name.upper().casefold() for field in fields)}
    candidates = (f"{header}_{suffix}" if suffix > 1 else header for suffix in count(1))
    return next(
        name for name in candidates if name.upper().casefold() not in used_names
    )


def _conform_to_bronze(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform rows to a bronze schema. Empty values become null except in string columns."""
    # Headers can contain arbitrary text, so apply the real column names last and never in SQL.
    fields = get_feed_fields(schema)
    header_by_alias = {
        f"value_{position}": header for position, header in enumerate(fields)
    }
    overflow_cols = [OVERFLOW_FIELD.name] if OVERFLOW_FIELD.name in schema.names else []
    raw_df = select_by_header(df, header_by_alias, FILE_KEY, *overflow_cols)
    types = {
        alias: fields[header].dataType for alias, header in header_by_alias.items()
    }
    cast_schema = extend_schema(
        StructType(),
        **{alias: dtype for alias, dtype in types.items() if dtype != TEXT},
    )
    output_cols = [
        *SOURCE_COLUMNS,
        *(field.name for field in fields.values()),
        *overflow_cols,
    ]
    return cast_columns(raw_df, cast_schema).toDF(*output_cols).to(schema)
