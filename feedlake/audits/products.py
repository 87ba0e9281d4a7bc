"""Checks for cards and loans that are inconsistent with their dates or their account."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import isnotnull, isnull, lag, when

from feedlake.functions.text import normalize_code
from feedlake.functions.times import day_of, month_of
from feedlake.operators.ledger import drop_null_rows
from feedlake.operators.versions import deduplicate_by_id
from feedlake.scaling.joins import skew_join


def stale_cards(
    cards: DataFrame, accounts: DataFrame, report_date: datetime.date
) -> DataFrame:
    """Find cards that are marked active but should be unusable on the report date.

    ``reason`` is the first match among ``expired``, ``unknown_account`` and ``account_closed``.
    Cards and accounts are deduplicated by id, keeping the greatest row.
    """
    active_cards = deduplicate_by_id(cards, "cardid").filter(
        normalize_code("status") == "active"
    )
    close_dates = deduplicate_by_id(accounts, "accountid").selectExpr(
        "accountid", "closedate", "1 AS known"
    )
    reason = (
        when(day_of("expirydate") < report_date, "expired")
        .when(isnull("known"), "unknown_account")
        .when(day_of("closedate") <= report_date, "account_closed")
    )
    return (
        skew_join(active_cards, close_dates, "accountid", "left", keys_like=cards)
        .select(
            "cardid", "accountid", "expirydate", "closedate", reason.alias("reason")
        )
        .filter(isnotnull("reason"))
    )


def schedule_gaps(payments: DataFrame) -> DataFrame:
    """Find ranges of missing months between consecutive instalments of each loan.

    Instalments are monthly, so a gap means rows were lost, and arrears would be understated.
    """
    due_months = (
        drop_null_rows(payments, "loanid", "duedate")
        .select("loanid", month_of("duedate").alias("month"))
        .distinct()
    )
    previous_month = lag("month").over(Window.partitionBy("loanid").orderBy("month"))
    return (
        due_months.withColumn("before", previous_month)
        .selectExpr(
            "loanid",
            "add_months(before, 1) AS first_missing",
            "add_months(month, -1) AS last_missing",
            "int(months_between(month, before)) - 1 AS months_missing",
        )
        .filter("months_missing > 0")
    )
