"""Control totals for reconciling stored tables against the source."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from feedlake.functions.constants import typed_literal, union_all
from feedlake.functions.inference import compatible_type_mask, preferred_type, type_name
from feedlake.plans.raw_load import OVERFLOW_FIELD, get_feed_fields
from feedlake.schemas import FILE_KEY, TEXT

_CONTROL_TOTALS_SCHEMA = (
    "table_name string, column_name string, row_count bigint, null_count bigint,"
    " total decimal(38,6), latest timestamp_ntz"
)
_BRONZE_PROFILE_SCHEMA = "table_name string, column_name string, row_count bigint, value_count bigint, data_type string"


def compute_control_totals(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per column: row and null counts, plus the numeric sum or latest timestamp."""

    def build_agg_sql(column: str, data_type: DataType) -> str:
        total = latest = "NULL"
        match data_type:
            case IntegralType():
                total = f"sum({column}::decimal(20,0))"
            case NumericType():
                total = f"sum({column})"
            case TimestampNTZType():
                latest = f"max({column})"
        return f"count(*), count(*) - count({column}), {total}::decimal(38,6), {latest}"

    table_totals = [
        _aggregate_per_column(
            table, df, {field.name: field for field in df.schema}, build_agg_sql
        )
        for table, df in tables.items()
    ]
    return union_all(spark, table_totals, _CONTROL_TOTALS_SCHEMA)


def profile_bronze_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the non-empty value count and stored type of each feed column in the bronze tables."""

    def build_agg_sql(column: str, data_type: DataType) -> str:
        value_count = (
            f"count_if({column} <> '')" if data_type == TEXT else f"count({column})"
        )
        return f"count(*), {value_count}, '{type_name(data_type)}'"

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        stats = _aggregate_per_column(
            table, df, get_feed_fields(df.schema), build_agg_sql
        )
        return (
            _add_overflow_column_stats(stats, table, df)
            if OVERFLOW_FIELD.name in df.columns
            else stats
        )

    return union_all(
        spark,
        [profile_table(*table) for table in tables.items()],
        _BRONZE_PROFILE_SCHEMA,
    )


def count_rows_per_file(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    source_cols: Sequence[str] = FILE_KEY,
) -> DataFrame:
    """Count each table's rows per source file, as identified by the two ``source_cols``."""
    table_sources = [
        df.select(lit(table), *source_cols) for table, df in tables.items()
    ]
    lineage = union_all(
        spark, table_sources, "table_name string, feed_date date, file_name string"
    )
    return lineage.groupBy(lineage.columns).agg(count("*").alias("row_count"))


def _add_overflow_column_stats(
    stats: DataFrame, table: str, df: DataFrame
) -> DataFrame:
    """Add statistics for the keys of the table's overflow map, inferring types from the values."""
    overflow_stats = (
        df.select(explode(OVERFLOW_FIELD.name).alias("name", "text"))
        .groupBy("name")
        .agg(
            count_if(col("text") != "").alias("in_map"),
            bit_and(compatible_type_mask("text")).alias("fitting"),
        )
    )
    joined = stats.toDF("table", "name", "rows", "in_column", "stored").join(
        overflow_stats, "name", "full"
    )
    return joined.fillna(0, ["in_column", "in_map"]).select(
        lit(table),
        "name",
        lit(df.count()),
        col("in_column") + col("in_map"),
        coalesce("stored", preferred_type("fitting")),
    )


def _aggregate_per_column(
    table: str,
    df: DataFrame,
    fields: Mapping[str, StructField],
    build_agg_sql: Callable[[str, DataType], str],
) -> DataFrame:
    """Compute the aggregates from ``build_agg_sql`` in one pass, with a row per labelled field."""
    aliases = {name: f"value_{index}" for index, name in enumerate(df.columns)}
    structs_sql = ", ".join(
        f"struct({build_agg_sql(aliases[f.name], f.dataType)})" for f in fields.values()
    )
    label = get(typed_literal(list(fields), "array<string>"), col("place"))
    return (
        df.toDF(*aliases.values())
        .selectExpr(f"array({structs_sql}) AS records")
        .selectExpr("posexplode_outer(records) AS (place, record)")
        .select(lit(table), label, "record.*")
    )
