"""Consistency checks of transactions against each other, their accounts and the daily extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    last,
    lit,
    make_dt_interval,
    max_by,
    when,
)

from feedlake.functions.money import MONEY_TOTAL_TYPE
from feedlake.functions.times import day_of
from feedlake.operators.ledger import distinct_entries, last_entry, filter_with_balance
from feedlake.scaling.scans import scan


def find_account_conflicts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count each account's transactions before it opened, after it closed or in another currency.

    A conflict with any of the account's rows is reported, so only their min and max values are
    needed. Transactions are aggregated to one row per account, day and currency before the join.
    """
    account_bounds = accounts.groupBy("accountid").agg(
        F.max(day_of("opendate")).alias("opened"),
        F.min(day_of("closedate")).alias("closed"),
        F.min("currency").alias("least_currency"),
        F.max("currency").alias("greatest_currency"),
    )
    daily_activity = transactions.groupBy(
        "accountid", day_of("transactiondatetime").alias("day"), "currency"
    ).agg(
        count("*").alias("transaction_count"),
        F.min("transactiondatetime").alias("first_time"),
        F.max("transactiondatetime").alias("last_time"),
    )
    currency = col("currency")
    currency_mismatch = (currency != col("least_currency")) | (
        currency != col("greatest_currency")
    )
    findings = array(
        when(col("day") < col("opened"), "before_open"),
        when(col("day") > col("closed"), "after_close"),
        when(currency_mismatch, "other_currency"),
    )
    return (
        daily_activity.join(account_bounds, "accountid")
        .withColumn("finding", explode(findings))
        .filter(isnotnull("finding"))
        .groupBy("accountid", "finding")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def find_balance_breaks(transactions: DataFrame) -> DataFrame:
    """Find entries whose balance is not the previous balance plus their amount.

    A break indicates a missing or altered row.
    """
    order_cols = ["transactiondatetime", "transactionid", "amount", "balanceafter"]
    with_previous = scan(
        distinct_entries(transactions, ["accountid"], order_cols),
        ["accountid"],
        order_cols,
        previous={
            "previous_id": col("transactionid"),
            "previous_balance": col("balanceafter"),
        },
    )
    expected = col("previous_balance") + col("amount")
    return with_previous.filter(col("balanceafter") != expected).select(
        "accountid",
        *order_cols,
        "previous_id",
        expected.cast(MONEY_TOTAL_TYPE).alias("expected_balance"),
        (col("balanceafter") - expected).cast(MONEY_TOTAL_TYPE).alias("gap"),
    )


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Find payments repeated under a different transaction id within ``within_seconds``.

    Payments are matched on account, amount and description.
    """
    payment_key = ["accountid", "amount", "description"]
    order_cols = ["transactiondatetime", "transactionid"]
    timestamp = col("transactiondatetime")
    with_previous = scan(
        distinct_entries(
            transactions.filter(col("amount") < 0), payment_key, order_cols
        ),
        payment_key,
        order_cols,
        previous={"previous_id": col("transactionid"), "previous_time": timestamp},
    )
    in_window = timestamp - col("previous_time") <= make_dt_interval(
        secs=lit(within_seconds)
    )
    duplicates = with_previous.filter(
        in_window & (col("transactionid") != col("previous_id"))
    )
    return duplicates.select(*payment_key, *order_cols, "previous_id", "previous_time")


def reconcile_extract_balances(
    account_updates: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compare each balance reported by an extract with the ledger's end-of-day balance.

    Both sides are aggregated to one row per account and day and then unioned, so the size of an
    account's window partition is bounded by the number of days.
    """
    reported_balances = (
        account_updates.filter(isnotnull("accountid"))
        .groupBy("accountid", "feed_date")
        .agg(max_by("currentbalance", "update_no").alias("reported_balance"))
        .withColumn("is_report", lit(True))
    )
    closing_balances = (
        filter_with_balance(transactions)
        .groupBy("accountid", day_of("transactiondatetime").alias("feed_date"))
        .agg(last_entry()["balanceafter"].alias("ledger_balance"))
        .withColumn("is_report", lit(False))
    )
    window = (
        Window.partitionBy("accountid")
        .orderBy("feed_date", "is_report")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    difference = (col("reported_balance") - col("ledger_balance")).cast(
        MONEY_TOTAL_TYPE
    )
    outcome = (
        when(difference == 0, "match")
        .when(difference != 0, "differs")
        .otherwise("unknown")
    )
    return (
        reported_balances.unionByName(closing_balances, allowMissingColumns=True)
        .withColumn(
            "ledger_balance", last("ledger_balance", ignorenulls=True).over(window)
        )
        .filter("is_report")
        .select("accountid", "feed_date", "reported_balance", "ledger_balance")
        .withColumns({"difference": difference, "outcome": outcome})
    )
