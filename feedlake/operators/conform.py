"""Parse the rows of declared sections into typed columns, matching fields by position."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, try_element_at, when
from pyspark.sql.types import DataType, StructType

from feedlake.functions.constants import typed_literal
from feedlake.functions.fields import split_delimited
from feedlake.functions.text import is_blank, quoted
from feedlake.functions.values import parse_string_sql, parse_value
from feedlake.schemas import TEXT, TableSpec

_DECLARED_FIELDS_TYPE = (
    "map<string, array<struct<place int, column_name string, data_type string>>>"
)


def split_into_columns(
    df: DataFrame, names: Sequence[str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Split ``line_text`` by position into the string columns ``names``, after ``keep_columns``.

    Extra fields are dropped and missing ones are null.
    """
    split_df = df.select(
        *keep_columns, split_delimited(col("line_text")).alias("fields")
    )
    field_exprs = [
        f"get(fields, {index}) AS {quoted(name)}" for index, name in enumerate(names)
    ]
    return split_df.selectExpr(*keep_columns, *field_exprs)


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Read the schema's columns as their types. Blank and unreadable values become null."""
    return df.withColumns({f.name: parse_value(f.name, f.dataType) for f in schema})


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse ``line_text`` into the schema's typed columns, placed after ``keep_columns``."""
    return cast_columns(split_into_columns(df, schema.names, keep_columns), schema)


def conform_valid_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`conform_to_schema`, but without the rows that hold an unreadable value."""
    raw_columns = {field: f"text of {field.name}" for field in schema}
    parsed_columns = {
        field.name: parse_value(raw_name, field.dataType)
        for field, raw_name in raw_columns.items()
    }
    is_valid = " AND ".join(
        f"({quoted(field.name)} IS NOT NULL OR {parse_string_sql(quoted(raw_name))} IS NULL)"
        for field, raw_name in raw_columns.items()
    )
    # Drop invalid rows by exploding a one-element or null array. A filter would be pushed down
    # below the parsing and split the line again for every column in the predicate.
    return (
        split_into_columns(df, list(raw_columns.values()))
        .withColumns(parsed_columns)
        .selectExpr(
            *map(quoted, schema.names),
            f"explode(if({is_valid}, array(0), NULL)) AS _kept",
        )
        .drop("_kept")
    )


def explode_declared_fields(
    df: DataFrame, tables: Sequence[TableSpec], type_filter: Callable[[DataType], bool]
) -> DataFrame:
    """Return one row per field whose declared type matches ``type_filter``.

    Processes all tables in one pass. Keeps the columns of ``df`` and adds ``column_name``,
    ``data_type`` and ``raw_value``.
    """
    fields_by_table = {
        table.name: [
            {
                "place": index,
                "column_name": field.name,
                "data_type": field.dataType.simpleString(),
            }
            for index, field in enumerate(table.schema)
            if type_filter(field.dataType)
        ]
        for table in tables
    }
    table_fields = try_element_at(
        typed_literal(fields_by_table, _DECLARED_FIELDS_TYPE), "table_name"
    )
    return (
        df.withColumn("fields", split_delimited(col("line_text")))
        .select("*", inline(table_fields))
        .filter("place < size(fields)")
        .selectExpr(
            *df.columns, "column_name", "data_type", "get(fields, place) AS raw_value"
        )
    )


def parse_fields(
    df: DataFrame, tables: Sequence[TableSpec], type_class: type[DataType]
) -> DataFrame:
    """Apply :func:`explode_declared_fields` for ``type_class`` and add the parsed ``value``."""
    parse_exprs = [
        when(
            col("data_type") == data_type.simpleString(),
            parse_value("raw_value", data_type),
        )
        for data_type in _declared_types(tables)
        if isinstance(data_type, type_class)
    ]
    fields = explode_declared_fields(
        df, tables, lambda data_type: isinstance(data_type, type_class)
    )
    return fields.withColumn("value", coalesce(*parse_exprs, lit(None)))


def find_invalid_values(df: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Return the non-blank fields from :func:`explode_declared_fields` that fail to parse."""
    failure_checks = [
        when(
            col("data_type") == data_type.simpleString(),
            parse_value("raw_value", data_type).isNull(),
        )
        for data_type in _declared_types(tables)
        if data_type != TEXT
    ]
    fields = explode_declared_fields(df, tables, lambda data_type: data_type != TEXT)
    return fields.filter(
        ~is_blank(col("raw_value")) & coalesce(*failure_checks, lit(False))
    )


def _declared_types(tables: Sequence[TableSpec]) -> list[DataType]:
    return list(
        dict.fromkeys(field.dataType for table in tables for field in table.schema)
    )
