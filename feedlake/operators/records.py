"""Parse the rows of any section into named values, using the section's header.

Lines are split on every pipe. Names and values are zipped to the shorter list, and a duplicate name
takes its last value. Input DataFrames come from :func:`feedlake.operators.sections.raw_rows`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    format_string,
    isnull,
    lit,
    lower,
    struct,
    trim,
    typeof,
    when,
)
from pyspark.sql.types import StructField, StructType

from feedlake.functions.constants import typed_literal
from feedlake.functions.fields import split_plain
from feedlake.functions.inference import compatible_type_mask, preferred_type
from feedlake.functions.text import quoted
from feedlake.functions.values import parse_value
from feedlake.operators.conform import cast_columns
from feedlake.operators.sections import split_header


def explode_named_values(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode each line into one row per name-value pair.

    Returns ``keep_columns``, ``column_name``, ``field_value`` and the 1-based position ``place``.
    """
    return (
        _align_fields_with_names(df)
        .selectExpr("*", "posexplode_outer(fields) AS (slot, field_value)")
        .filter("slot < size(names)")
        .filter("NOT doubled OR array_position(names, get(names, slot)) = slot + 1")
        .selectExpr(
            *keep_columns,
            "get(names, slot) AS column_name",
            "field_value",
            "if(doubled, size(names) - slot, slot + 1) AS place",
        )
    )


def select_by_header(
    df: DataFrame,
    headers: Mapping[str, str],
    keep_columns: Sequence[str] = (),
    extras_column: str | None = None,
) -> DataFrame:
    """Select ``keep_columns`` and one column per ``headers`` entry (output name to header name).

    This aligns sections whose columns differ in order or number. A value is null if the row has no
    field of that name. If given, ``extras_column`` holds a map of all remaining names to values.
    """
    # Fast path: most headers are a prefix of the requested names, so no lookup by name is needed.
    select_exprs = [
        f"""get(fields, CASE WHEN usual THEN if({index} < size(names), {index}, -1)
                WHEN NOT doubled AND get(names, {index}) = wanted[{index}] THEN {index}
                ELSE int(array_position(names, wanted[{index}])) - 1 END) AS {quoted(column)}"""
        for index, column in enumerate(headers)
    ]
    if extras_column is not None:
        extra_entries = """filter(arrays_zip(names, fields), (pair, slot) -> pair.fields IS NOT NULL
            AND array_position(names, pair.names) = slot + 1
            AND NOT array_contains(wanted, pair.names))"""
        select_exprs.append(
            f"if(usual, map(), map_from_entries({extra_entries})) AS {quoted(extras_column)}"
        )
    expected_header = typed_literal(
        ["".join(f"{name}|" for name in headers.values())], "array<string>"
    )[0]
    helper_columns = {
        "wanted": typed_literal(list(headers.values()), "array<string>"),
        "usual": expected_header.startswith(concat("header", lit("|"))),
    }
    return (
        _align_fields_with_names(df)
        .withColumns(helper_columns)
        .selectExpr(*keep_columns, *select_exprs)
    )


def union_sections(
    df: DataFrame, names: Sequence[str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``names`` with :func:`select_by_header`, matching headers case-insensitively."""
    return select_by_header(
        _lowercase_headers(df), {name: name.lower() for name in names}, keep_columns
    )


def cast_to_table_schema(
    df: DataFrame, schema: StructType, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_columns``, a ``values`` struct cast to a stored schema, and a ``reason``.

    Names match case-insensitively, and blank values become null. The reason is empty for a valid
    row. Otherwise it lists the values that fail to parse or have no column in the table.
    """
    fields_by_alias = {f"value_{index}": field for index, field in enumerate(schema)}
    headers = {alias: field.name.lower() for alias, field in fields_by_alias.items()}
    parsed_columns = {
        f"read_{alias}": _cast_to_stored_type(alias, field)
        for alias, field in fields_by_alias.items()
    }
    cast_errors = [
        when(
            isnull(f"read_{alias}") & (trim(alias) != ""),
            format_string(
                "%s: '%s' is not a %s", lit(field.name), alias, typeof(f"read_{alias}")
            ),
        )
        for alias, field in fields_by_alias.items()
    ]
    unknown_column_errors = """transform(map_keys(map_filter(others, (name, text) -> trim(text) <> '')),
        name -> name || ': no such column')"""
    parsed = select_by_header(
        _lowercase_headers(df), headers, keep_columns, "others"
    ).withColumns(parsed_columns)
    # Explode a one-element array so a filter on the reason does not re-split the line per column.
    reason = explode(array(concat_ws("; ", *cast_errors, expr(unknown_column_errors))))
    return parsed.select(
        *keep_columns, struct(*parsed_columns).alias("values"), reason.alias("reason")
    )


def conform_by_name(
    df: DataFrame, schema: StructType, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """:func:`union_sections` in a schema's types. Blank and unreadable values become null."""
    return cast_columns(union_sections(df, schema.names, keep_columns), schema)


def infer_column_types(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Infer the ``data_type`` per ``table_name``, ``column_name`` and any ``by`` columns.

    The result is the first of :data:`feedlake.functions.inference.INFERRED_TYPES` compatible with
    all of the column's ``value_count`` non-empty values, or ``string`` if there are none.
    ``place`` is the earliest position of the name in any header.
    """
    group_keys = ["table_name", *by]
    return (
        explode_named_values(df, group_keys)
        .withColumn("fitting", compatible_type_mask("field_value"))
        .groupBy(*group_keys, "column_name")
        .agg(
            bit_and("fitting").alias("fitting"),
            count_if(col("field_value") != "").alias("value_count"),
            F.min("place").alias("place"),
        )
        .withColumn("data_type", preferred_type("fitting"))
        .drop("fitting")
    )


def _lowercase_headers(df: DataFrame) -> DataFrame:
    return split_header(df.withColumn("header", lower("header")))


def _cast_to_stored_type(column: str, field: StructField) -> Column:
    """Parse with the feed's rules, or ``try_cast`` for unsupported types such as ``double``."""
    try:
        return parse_value(column, field.dataType)
    except TypeError:
        return col(column).try_cast(field.dataType)


def _align_fields_with_names(df: DataFrame) -> DataFrame:
    """Add a ``fields`` array aligned with ``names``.

    If the header has duplicate names, both arrays are reversed so a lookup finds the last value.
    """
    with_names = df if "names" in df.columns else split_header(df)
    pair_count = "least(size(names), size(fields))"
    aligned_arrays = {
        name: expr(f"if(doubled, reverse(slice({name}, 1, {pair_count})), {name})")
        for name in ("names", "fields")
    }
    return with_names.withColumn("fields", split_plain("line_text")).withColumns(
        aligned_arrays
    )
