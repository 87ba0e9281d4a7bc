"""Point-in-time joins and daily account snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    unix_date,
    when,
)

from feedlake.functions.money import MONEY_TOTAL_TYPE, total
from feedlake.functions.times import day_of
from feedlake.history.changes import get_extract_dates, history, build_versions
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import materialize
from feedlake.schemas import ACCOUNTS, CUSTOMERS, TableSpec

# Sentinel epoch days before and after every date, used as bounds for open-ended periods.
_MIN_EPOCH_DAY = -(2**31)
_MAX_EPOCH_DAY = 2**31 - 1


def transactions_as_of(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    account_updates: DataFrame,
    customer_updates: DataFrame,
) -> DataFrame:
    """Join each transaction to its account and customer as of the transaction date.

    Transactions with a null timestamp match the stored rows. The two histories are first merged
    into one timeline per account, so the transactions are joined only once. The timeline starts
    a new period only when an output column changes, so it has at most one per extract date.
    """
    account_columns = ["customerid", "branchid", "accounttypeid", "status"]
    customer_columns = ["customersegment", "kycstatus", "postcode"]
    account_periods = _build_validity_periods(
        accounts, account_updates, ACCOUNTS, account_columns
    )
    customer_periods = _build_validity_periods(
        customers, customer_updates, CUSTOMERS, customer_columns
    ).withColumnsRenamed({"since": "holder_since", "until": "holder_until"})
    since = greatest("since", "holder_since")
    until = least("until", "holder_until")
    overlaps = since < until
    merged = skew_join(
        account_periods,
        customer_periods,
        "customerid",
        "left",
        condition=overlaps,
        keys_like=accounts,
    )
    timeline = merged.select(
        "accountid",
        *account_columns,
        *customer_columns,
        since.alias("since"),
        until.alias("until"),
    )

    transaction_day = _to_epoch_day(day_of("transactiondatetime"), _MIN_EPOCH_DAY)
    in_period = (col("since") <= transaction_day) & (transaction_day < col("until"))
    facts = transactions.select(
        "transactionid", "accountid", "transactiondatetime", "amount"
    )
    return (
        skew_join(
            facts, materialize(timeline), "accountid", "left", condition=in_period
        )
        .drop("since", "until")
        .withColumnRenamed("status", "accountstatus")
    )


def branch_daily_positions(
    accounts: DataFrame, account_updates: DataFrame
) -> DataFrame:
    """Count all accounts and sum their balances by branch and currency as of each extract date.

    To avoid repeating accounts for every date, each version contributes a positive delta on its
    start date and a negative one on its end date. Positions are the running totals of the deltas.
    """
    version_window = Window.partitionBy("accountid").orderBy("feed_date")
    versions = build_versions(accounts, account_updates, ACCOUNTS).withColumn(
        "ends", lead("feed_date").over(version_window)
    )
    sign = col("sign")
    deltas = (
        versions.withColumn("sign", explode(lit([1, -1])))
        .filter((sign > 0) | isnotnull("ends"))
        .withColumn("since", when(sign > 0, col("feed_date")).otherwise(col("ends")))
        .groupBy("branchid", "currency", "since")
        .agg(
            F.sum(sign).alias("account_count"),
            F.sum(sign * isnull("closedate").cast("int")).alias("open_accounts"),
            total(sign * col("currentbalance")).alias("total_balance"),
        )
    )
    running_window = Window.partitionBy("branchid", "currency").orderBy("since")
    running_totals = {
        "account_count": F.sum("account_count").over(running_window),
        "open_accounts": F.sum("open_accounts").over(running_window),
        "total_balance": F.sum("total_balance")
        .over(running_window)
        .cast(MONEY_TOTAL_TYPE),
    }
    positions = deltas.withColumns(
        {**running_totals, "until": lead("since").over(running_window)}
    )

    since = _to_epoch_day(col("since"), _MIN_EPOCH_DAY)
    until = _to_epoch_day(col("until"), _MAX_EPOCH_DAY)
    dates = lit(get_extract_dates(account_updates)).cast("array<date>")
    dates_in_period = F.filter(
        dates, lambda date: unix_date(date).between(since, until - 1)
    )
    return positions.filter(col("account_count") > 0).select(
        explode(dates_in_period).alias("feed_date"),
        "branchid",
        "currency",
        *running_totals,
    )


def _build_validity_periods(
    stored: DataFrame,
    updates: DataFrame,
    table: TableSpec,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return each key's tracked values over contiguous ``[since, until)`` epoch-day periods.

    A key missing from the stored table gets a period of nulls before its first update.
    """
    changes = history(
        build_versions(stored, updates, table), table.key, tracked_columns
    )
    is_new_key = (col("version_no") == 1) & isnotnull("valid_from")
    is_known = col("known")
    since = _to_epoch_day(col("valid_from"), _MIN_EPOCH_DAY)
    until = _to_epoch_day(col("valid_to"), _MAX_EPOCH_DAY)
    return (
        changes.withColumn("known", explode(lit([True, False])))
        .filter(is_known | is_new_key)
        .select(
            table.key,
            *[when(is_known, col(name)).alias(name) for name in tracked_columns],
            when(is_known, since).otherwise(_MIN_EPOCH_DAY).alias("since"),
            when(is_known, until).otherwise(since).alias("until"),
        )
    )


def _to_epoch_day(date: Column, default: int) -> Column:
    return coalesce(unix_date(date), lit(default))
