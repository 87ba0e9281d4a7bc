"""Approximate metrics from mergeable sketches, for when exact results would shuffle every value.

A full ledger scan runs hundreds of thousands of tasks, each producing its own sketch.
Large sketches are therefore merged in two stages: within shards of tasks, then across shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    grouping,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    trim,
    when,
)

from feedlake.functions.text import ascii_upper
from feedlake.functions.times import month_of
from feedlake.operators.details import get_account_customer_pairs
from feedlake.operators.ledger import drop_null_rows
from feedlake.scaling.joins import skew_join
from feedlake.schemas import MONEY

_NUM_SHARDS = 1024
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_SKETCH_SIZE = 8192


def active_customers(
    transactions: DataFrame, accounts: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Estimate distinct transacting customers per month, by channel and overall (HyperLogLog++)."""
    activity = (
        drop_null_rows(transactions, "transactiondatetime")
        .select(
            "accountid", month_of("transactiondatetime").alias("month_start"), "channel"
        )
        .distinct()
    )
    grain = when(grouping("channel") == 1, "month").otherwise("channel")
    approx_count = approx_count_distinct("customerid", relative_error)
    return (
        skew_join(
            get_account_customer_pairs(accounts),
            activity,
            "accountid",
            keys_like=accounts,
        )
        .groupingSets(
            [["month_start", "channel"], ["month_start"]], "month_start", "channel"
        )
        .agg(grain.alias("grain"), approx_count.alias("active_customers"))
        .select("grain", "month_start", "channel", "active_customers")
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of absolute transaction amounts by channel and currency.

    A KLL sketch over integer pennies keeps the rank error near 0.04% and returns amounts present
    in the data. A sketch over doubles would lose precision on the largest amounts.
    """
    scale_factor = 10**MONEY.scale
    pennies = (F.abs("amount") * scale_factor).cast("bigint")
    sketches = (
        drop_null_rows(transactions, "amount")
        .groupBy("channel", "currency", _shard_column())
        .agg(kll_sketch_agg_bigint(pennies, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("channel", "currency")
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )

    def get_quantile(rank: float) -> Column:
        quantile_pennies = kll_sketch_get_quantile_bigint("sketch", lit(rank))
        return (quantile_pennies.cast("decimal(20,0)") / scale_factor).cast(MONEY)

    return sketches.select(
        "channel",
        "currency",
        kll_sketch_get_n_bigint("sketch").alias("value_count"),
        *[get_quantile(rank).alias(name) for name, rank in _QUANTILES.items()],
    )


def frequent_payees(transactions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find payees with at least ``min_share`` of outgoing payments, using a frequent-items sketch.

    The count error is at most a quarter of that threshold, so every payee that reaches the
    threshold is returned, and none below half of it.
    """
    max_items = math.ceil(12 / min_share)
    payee = ascii_upper(trim("description"))
    merged = (
        transactions.filter((col("amount") < 0) & (trim("description") != ""))
        .select(payee.alias("payee"))
        .groupBy(_shard_column())
        .agg(
            expr(f"approx_top_k_accumulate(payee, {max_items}) AS sketch"),
            count("*").alias("n"),
        )
        # Group by a constant: in a global aggregate, a task with no rows fails on its empty sketch.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
            F.sum("n").alias("n"),
        )
    )
    return (
        merged.selectExpr(
            "n", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
        )
        .filter(col("count") >= 0.75 * min_share * col("n"))
        .selectExpr("item AS payee", "count AS payment_count")
    )


def _shard_column() -> Column:
    return (spark_partition_id() % _NUM_SHARDS).alias("shard")
