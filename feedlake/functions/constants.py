"""Helpers for embedding settings and run statistics as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType


def typed_literal(value: object, data_type: DataType | str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given type."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(typed_literal(records, ArrayType(schema)))
    )


def union_all(spark: SparkSession, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    """Union zero or more DataFrames, matching their columns to the schema by position."""
    return reduce(DataFrame.union, dfs, inline_table(spark, [], schema).limit(0))
