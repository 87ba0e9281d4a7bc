"""Exact monetary aggregates. Negative amounts are outflows from the account."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

MONEY_TOTAL_TYPE = "decimal(38,2)"


def inflow() -> Column:
    """Return ``amount`` if it is positive, otherwise 0."""
    return greatest(col("amount"), lit(0))


def outflow() -> Column:
    """Return the absolute value of ``amount`` if it is negative, otherwise 0."""
    return greatest(-col("amount"), lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def cash_flow_aggregates() -> list[Column]:
    """Return the ``transaction_count``, ``money_in`` and ``money_out`` aggregate expressions."""
    return [
        count("*").alias("transaction_count"),
        total(inflow()).alias("money_in"),
        total(outflow()).alias("money_out"),
    ]


def cash_flow_rollup_aggregates(weight: Column | int = 1) -> list[Column]:
    """Roll up :func:`cash_flow_aggregates` results, multiplying each row by ``weight``."""
    return [
        F.sum(col("transaction_count") * weight).alias("transaction_count"),
        total(col("money_in") * weight).alias("money_in"),
        total(col("money_out") * weight).alias("money_out"),
    ]
