"""Account-level statement, balance and activity reports."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    signum,
    struct,
    timestamp_add,
    when,
)

from feedlake.functions.money import MONEY_TOTAL_TYPE, cash_flow_aggregates, outflow
from feedlake.functions.times import day_of, month_of
from feedlake.operators.ledger import (
    BALANCE_ORDER,
    last_entry,
    filter_with_balance,
    drop_null_rows,
)
from feedlake.operators.versions import distinct_by_hash, deduplicate_by_id
from feedlake.scaling.blocks import BLOCK_COLUMN, find_block_boundaries, assign_blocks
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scans import scan
from feedlake.scaling.scratch import materialize
from feedlake.schemas import MONEY

_DAYS_PER_YEAR = 365


def monthly_statements(transactions: DataFrame) -> DataFrame:
    """Compute monthly totals and opening and closing balances per account, ignoring duplicates."""
    entry_cols = ["transactiondatetime", "transactionid", "amount", "balanceafter"]
    first = F.min(struct(*entry_cols))
    last = F.max(struct(*entry_cols))
    valid_transactions = drop_null_rows(
        transactions, "accountid", "transactiondatetime", "amount"
    )
    return (
        distinct_by_hash(valid_transactions, ["accountid", *entry_cols])
        .groupBy("accountid", month_of("transactiondatetime").alias("month_start"))
        .agg(
            *cash_flow_aggregates(),
            (first["balanceafter"] - first["amount"])
            .cast(MONEY_TOTAL_TYPE)
            .alias("opening_balance"),
            last["balanceafter"].alias("closing_balance"),
        )
    )


def daily_balances(
    transactions: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Compute each account's daily closing balance for a period, from its first transaction on.

    Days without a transaction are forward-filled and flagged as ``carried``. Transactions before
    ``start`` are grouped into that day, so a window partition has at most one row per period day.
    """
    day = day_of("transactiondatetime")
    closing_entries = (
        filter_with_balance(transactions)
        .filter(day <= end)
        .groupBy("accountid", greatest(day, lit(start)).alias("day"))
        .agg(last_entry().alias("last"))
    )
    next_active_day = lead("day").over(Window.partitionBy("accountid").orderBy("day"))
    return (
        closing_entries.withColumn(
            "until", coalesce(date_sub(next_active_day, 1), lit(end))
        )
        .withColumn("balance_date", explode(sequence("day", "until")))
        .select(
            "accountid",
            "balance_date",
            col("last.balanceafter").alias("closing_balance"),
            (day_of("last.transactiondatetime") < col("balance_date")).alias("carried"),
        )
    )


def accrued_interest(
    transactions: DataFrame,
    accounts: DataFrame,
    account_types: DataFrame,
    start: datetime.date,
    end: datetime.date,
) -> DataFrame:
    """Compute each account's monthly credit interest from daily balances up to its close date.

    Positive balances earn simple interest (Actual/365) at the account type's highest rate, rounded
    once per month. Interest is null if the account has no rate.
    """
    rates = account_types.groupBy("accounttypeid").agg(
        F.max("interestrate").alias("interestrate")
    )
    terms = deduplicate_by_id(accounts, "accountid").select(
        "accountid", "accounttypeid", "closedate"
    )
    account_rates = skew_join(terms, rates, "accounttypeid", "left", keys_like=accounts)
    balances = daily_balances(transactions, start, end).join(account_rates, "accountid")
    credit_sum = F.sum(greatest("closing_balance", lit(0))).cast("decimal(20,2)")
    # Scale to integer cents and millionths to stay exact; Spark's decimal division loses precision.
    scaled_interest = F.expr(
        "(credit * 100)::decimal(20,0) * (interestrate * 1000000)::decimal(18,0)"
    )
    divisor = _DAYS_PER_YEAR * 1_000_000
    numerator = scaled_interest + signum(scaled_interest).cast("int") * (divisor // 2)
    return (
        balances.filter(~(col("balance_date") > day_of("closedate")).eqNullSafe(True))
        .groupBy(
            "accountid", month_of("balance_date").alias("month_start"), "interestrate"
        )
        .agg(count("*").cast("int").alias("day_count"), credit_sum.alias("credit"))
        .withColumns(
            {
                "credit_balance_days": col("credit").cast(MONEY_TOTAL_TYPE),
                "interest": ((numerator - numerator % divisor) / (100 * divisor)).cast(
                    MONEY_TOTAL_TYPE
                ),
            }
        )
        .drop("credit")
    )


def dormant_accounts(
    accounts: DataFrame,
    transactions: DataFrame,
    report_date: datetime.date,
    min_idle_days: int = 90,
) -> DataFrame:
    """Return open accounts that have been inactive for at least ``min_idle_days``.

    Inactivity is measured from the last transaction, falling back to the open date. Accounts with
    neither are included.
    """
    activity = (
        transactions.filter(day_of("transactiondatetime") <= report_date)
        .groupBy("accountid")
        .agg(F.max("transactiondatetime").alias("last_transaction"))
    )
    last_activity_date = coalesce(day_of("last_transaction"), day_of("opendate"))
    days_idle = date_diff(lit(report_date), last_activity_date)
    return (
        deduplicate_by_id(accounts, "accountid")
        .filter(isnull("closedate"))
        .join(activity, "accountid", "left")
        .filter(days_idle.isNull() | (days_idle >= min_idle_days))
        .select(
            "accountid",
            "customerid",
            "currentbalance",
            "currency",
            "last_transaction",
            days_idle.alias("idle_days"),
        )
    )


def overdraft_periods(
    transactions: DataFrame, accounts: DataFrame, account_types: DataFrame
) -> DataFrame:
    """Find periods of consecutive ledger entries in which an account exceeded its overdraft limit.

    ``ended`` is the time of the first entry after the period. An account's limit is the maximum
    across its rows' account types, or 0. Only accounts that ever exceeded their limit are sorted.
    """
    ledger = drop_null_rows(transactions, "accountid", *BALANCE_ORDER).select(
        *BALANCE_ORDER, "accountid"
    )
    overdrawn = materialize(_find_overdrawn_accounts(ledger, accounts, account_types))
    deduplicated = skew_join(ledger, overdrawn, "accountid").distinct()
    entries = assign_blocks(deduplicated, ["accountid"], BALANCE_ORDER, like=ledger)
    is_over_limit = col("balanceafter") < -col("overdraft_limit")
    start_flag = (is_over_limit & ~col("was_beyond").eqNullSafe(True)).cast("int")
    lagged = scan(
        entries, ["accountid"], BALANCE_ORDER, previous={"was_beyond": is_over_limit}
    )
    period_rows = materialize(lagged.filter(is_over_limit | col("was_beyond")))
    numbered = scan(
        period_rows, ["accountid"], BALANCE_ORDER, total={"spells_before": start_flag}
    )

    period_number = (col("spells_before") + start_flag).cast("int").alias("spell_no")
    return numbered.groupBy("accountid", period_number, "overdraft_limit").agg(
        F.min("transactiondatetime").alias("started"),
        F.min(when(~is_over_limit, col("transactiondatetime"))).alias("ended"),
        count_if(is_over_limit).alias("entry_count"),
        F.min("balanceafter").alias("lowest_balance"),
    )


def _find_overdrawn_accounts(
    ledger: DataFrame, accounts: DataFrame, account_types: DataFrame
) -> DataFrame:
    type_limits = account_types.groupBy("accounttypeid").agg(
        F.max("overdraftlimit").alias("limit")
    )
    limits = (
        skew_join(accounts, type_limits, "accounttypeid", "left")
        .groupBy("accountid")
        .agg(coalesce(F.max("limit"), lit(0)).cast(MONEY).alias("overdraft_limit"))
    )
    min_balances = ledger.groupBy("accountid").agg(F.min("balanceafter").alias("low"))
    return (
        min_balances.join(limits, "accountid")
        .filter("low < -overdraft_limit")
        .drop("low")
    )


def transaction_velocity(transactions: DataFrame) -> DataFrame:
    """Return each distinct transaction with its account's rolling 24-hour count and outflow."""
    order_cols = ["transactiondatetime", "transactionid", "amount"]
    ledger = drop_null_rows(transactions, "accountid", *order_cols).select(
        "accountid", *order_cols
    )
    boundaries = find_block_boundaries(ledger, ["accountid"], order_cols)
    entries = ledger.distinct()
    if boundaries is None:
        return _velocity_by_window(entries)

    non_skewed = _velocity_by_window(entries.filter(~boundaries.is_long()))
    events = materialize(
        boundaries.apply(_add_window_deltas(entries.filter(boundaries.is_long())))
    )
    metrics = {name: col(name) for name in ("count_24h", "money_out_24h")}
    skewed = scan(events, ["accountid"], order_cols, total=metrics).filter(
        isnotnull("transactionid")
    )
    return non_skewed.unionByName(
        skewed.drop(BLOCK_COLUMN).to(non_skewed.schema.toNullable())
    )


def _velocity_by_window(entries: DataFrame) -> DataFrame:
    """Compute rolling 24-hour metrics as the difference between two running totals.

    This avoids a sliding window frame, which Spark would re-aggregate for every row.
    """
    window_prefix = "PARTITION BY accountid ORDER BY transactiondatetime RANGE BETWEEN UNBOUNDED PRECEDING"

    def rolling_sum_sql(expr: str) -> str:
        return (
            f"sum({expr}) OVER ({window_prefix} AND CURRENT ROW)"
            f" - coalesce(sum({expr}) OVER ({window_prefix} AND INTERVAL 24 HOURS PRECEDING), 0)"
        )

    return entries.withColumn("outflow", outflow()).selectExpr(
        *entries.columns,
        f"{rolling_sum_sql('1')} AS count_24h",
        f"cast({rolling_sum_sql('outflow')} AS {MONEY_TOTAL_TYPE}) AS money_out_24h",
    )


def _add_window_deltas(entries: DataFrame) -> DataFrame:
    """Append delta rows that add each entry at its timestamp and subtract it 24 hours later.

    Delta rows have a null ID and sort before entries with the same timestamp, so the running total
    at an entry equals its rolling 24-hour value. Unlike a window frame, this works across blocks.
    """
    sign = col("sign")
    event_time = timestamp_add(
        "HOUR", when(sign > 0, 0).otherwise(24), "transactiondatetime"
    )
    deltas = (
        entries.withColumn("sign", explode(lit([1, -1])))
        .groupBy("accountid", event_time.alias("transactiondatetime"))
        .agg(
            F.sum(sign).alias("count_24h"),
            F.sum(sign * outflow()).alias("money_out_24h"),
        )
    )
    return entries.unionByName(deltas, allowMissingColumns=True)
