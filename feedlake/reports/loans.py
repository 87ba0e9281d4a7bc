"""Loan portfolio reports."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_diff, lit, when

from feedlake.functions.money import MONEY_TOTAL_TYPE
from feedlake.functions.times import day_of
from feedlake.operators.ledger import drop_null_rows


def loan_arrears(
    loans: DataFrame, payments: DataFrame, report_date: datetime.date
) -> DataFrame:
    """Compute each loan's arrears, days past due and ageing ``band`` as of the report date.

    An instalment's shortfall is the amount still unpaid on that date. Overpaying one instalment
    does not offset another, and duplicate rows are counted once.
    """
    amount_paid = when(day_of("paymentdate") <= report_date, col("amountpaid"))
    shortfall = col("amountdue") - coalesce(amount_paid, lit(0))
    overdue = (
        payments.filter((day_of("duedate") <= report_date) & (shortfall > 0))
        .distinct()
        .groupBy("loanid")
        .agg(
            F.sum(shortfall).alias("arrears"),
            count("*").alias("unpaid_count"),
            date_diff(lit(report_date), F.min(day_of("duedate"))).alias(
                "days_past_due"
            ),
        )
    )
    days_past_due = col("days_past_due")
    band = (
        when(days_past_due.isNull(), "current")
        .when(days_past_due <= 30, "0-30")
        .when(days_past_due <= 60, "31-60")
        .when(days_past_due <= 90, "61-90")
        .otherwise("over 90")
    )
    return (
        drop_null_rows(loans, "loanid")
        .select("loanid")
        .distinct()
        .join(overdue, "loanid", "left")
        .withColumns(
            {
                "arrears": coalesce("arrears", lit(0)).cast(MONEY_TOTAL_TYPE),
                "band": band,
            }
        )
        .fillna(0, ["unpaid_count", "days_past_due"])
    )
