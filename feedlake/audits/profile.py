"""Table profiling: previews, column statistics and samples for manual review."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    row_number,
    shiftright,
    stack,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, TimestampNTZType, TimestampType

from feedlake.functions.constants import inline_table
from feedlake.functions.text import quoted
from feedlake.functions.times import format_timestamp
from feedlake.scaling.concurrency import map_concurrently
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import materialize
from feedlake.scaling.sizes import estimated_bytes

_FEWEST_LOTS, _MOST_LOTS = 512, 65_536
_SAMPLE_BUCKET_BYTES = 2**20
_PREVIEW_SCHEMA = "table_name string, row_no int, column_name string, field_value string, row_count bigint"


def preview_table(df: DataFrame, n: int = 5, order_by: str | None = None) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or in read order if it is not given."""
    return (df.orderBy(order_by) if order_by else df).limit(n)


def preview_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], n: int = 5
) -> DataFrame:
    """Return each table's ``row_count`` and ``n`` rows as strings, one output row per value."""

    def collect_preview(table: str) -> list[tuple]:
        df = tables[table]
        preview_rows = (
            preview_table(df, n).select(*map(_format_as_string, df.schema)).collect()
        )
        row_count = df.count()
        return [
            (table, row_no, column, value, row_count)
            for row_no, row in enumerate(preview_rows, start=1)
            for column, value in zip(df.columns, row, strict=True)
        ]

    return inline_table(
        spark,
        chain.from_iterable(map_concurrently(spark, collect_preview, tables)),
        _PREVIEW_SCHEMA,
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column: nulls, distinct values, skew and string length.

    ``top_count`` is the frequency of the most common value and reveals columns with hot keys.
    """
    profiles = [
        _profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, profiles)


def _format_as_string(field: StructField) -> Column:
    value = col(quoted(field.name))
    is_timestamp = isinstance(field.dataType, TimestampNTZType | TimestampType)
    return format_timestamp(value) if is_timestamp else value.cast("string")


def _profile(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan, unpivoting to one column per data type to preserve types."""
    cols_by_type = {
        data_type: f"slot_{n}"
        for n, data_type in enumerate({f.dataType: 0 for f in df.schema})
    }
    null_lit = lit(None)
    stack_args = [
        expr
        for index, field in enumerate(df.schema)
        for expr in (
            lit(index),
            *[
                col(field.name) if data_type == field.dataType else null_lit
                for data_type in cols_by_type
            ],
        )
    ]
    unpivoted = df.select(stack(lit(len(df.columns)), *stack_args)).toDF(
        "place", *cols_by_type.values()
    )
    is_not_null = reduce(lambda acc, x: acc | x, map(isnotnull, cols_by_type.values()))
    count = col("count")
    string_col = cols_by_type.get(StringType(), null_lit.cast("string"))
    stats = (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("place")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(~is_not_null, count)).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.max(when(is_not_null, count)).alias("top_count"),
            F.max(length(string_col)).alias("max_length"),
        )
    )
    indexed_cols = enumerate(df.columns)
    column_names = inline_table(
        df.sparkSession, indexed_cols, "place int, column_name string"
    )
    count_cols = ["row_count", "null_count", "distinct_count", "top_count"]
    return column_names.join(stats, "place", "left").fillna(0, count_cols).drop("place")


def stratified_sample(
    df: DataFrame, stratum: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Randomly sample exactly ``ceil(n / one_in)`` of each stratum's ``n`` distinct rows.

    Rows with the lowest seeded hash of their values are selected, so the sample is independent of
    row order and partitioning. Ranking a whole stratum would put it in a single task, so rows are
    counted in hash-range buckets and only the buckets that contribute to the sample are ranked.
    """
    num_buckets = min(
        _MOST_LOTS, max(_FEWEST_LOTS, estimated_bytes(df) // _SAMPLE_BUCKET_BYTES)
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    bucketed = df.withColumns(
        {
            "stratum": struct(stratum),
            "ticket": row_hash,
            "lot": shiftright(row_hash, 65 - num_buckets.bit_length()),
        }
    )
    window = Window.partitionBy("stratum")
    sample_size = ceil(F.sum("count").over(window).cast("decimal(20,0)") / one_in).cast(
        "bigint"
    )
    preceding_count = F.sum("count").over(window.orderBy("lot")) - col("count")
    quotas = materialize(
        bucketed.select("stratum", "lot", "ticket", df.columns[0])
        .distinct()
        .groupBy("stratum", "lot")
        .count()
        .select("stratum", "lot", (sample_size - preceding_count).alias("quota"))
        .filter(col("quota") > 0)
    )
    rank = row_number().over(
        Window.partitionBy("stratum", "lot").orderBy("ticket", *df.columns)
    )
    ranked = (
        skew_join(bucketed, quotas, ["stratum", "lot"])
        .distinct()
        .withColumn("place", rank)
    )
    return ranked.filter(col("place") <= col("quota")).select(df.columns)
