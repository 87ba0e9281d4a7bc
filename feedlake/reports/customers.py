"""Customer reports: holdings, spending, compliance and identity resolution.

Reports based on the silver join pre-aggregate transactions by account before applying
:func:`feedlake.operators.details.with_silver_weights`, reducing high-volume accounts to a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    right,
    when,
)

from feedlake.functions.money import (
    cash_flow_rollup_aggregates,
    cash_flow_aggregates,
    total,
)
from feedlake.functions.text import ascii_upper, normalize_code
from feedlake.functions.times import month_of
from feedlake.operators.details import get_account_customer_pairs, with_silver_weights
from feedlake.operators.ledger import drop_null_rows
from feedlake.scaling.graphs import connected_components
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import ScratchDir

_PHONE_DIGITS = 10


def customer_overview(
    customers: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    loans: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Summarize accounts, cards, loans and transaction activity, with one row per customer.

    A joint account counts toward each of its holders.
    """
    holdings = get_account_customer_pairs(accounts)
    activity = transactions.groupBy("accountid").agg(
        count("*").alias("transactions"),
        F.min("transactiondatetime").alias("first"),
        F.max("transactiondatetime").alias("last"),
    )
    account_stats = (
        skew_join(holdings, activity, "accountid", "left", keys_like=accounts)
        .groupBy("customerid")
        .agg(
            count("*").alias("account_count"),
            F.sum("transactions").alias("transaction_count"),
            F.min("first").alias("first_transaction"),
            F.max("last").alias("last_transaction"),
        )
    )
    card_counts = (
        skew_join(
            cards.select("cardid", "accountid"),
            holdings,
            "accountid",
            right_like=accounts,
        )
        .groupBy("customerid")
        .agg(count_distinct("cardid").alias("card_count"))
    )
    loan_counts = loans.groupBy("customerid").agg(
        count_distinct("loanid").alias("loan_count")
    )

    overview = _customer_ids(customers)
    for metrics in (account_stats, card_counts, loan_counts):
        overview = overview.join(metrics, "customerid", "left")
    count_cols = ["account_count", "card_count", "loan_count", "transaction_count"]
    return overview.fillna(0, count_cols).select(
        "customerid", *count_cols, "first_transaction", "last_transaction"
    )


def segment_category_spend(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Break down card spending by merchant category for each segment, month and currency."""
    payments = (
        drop_null_rows(transactions, "transactiondatetime", "merchantcategory")
        .filter(col("amount") < 0)
        .withColumn("month_start", month_of("transactiondatetime"))
        .groupBy("accountid", "month_start", "currency", "merchantcategory")
        .agg(count("*").alias("payments"), F.sum(-col("amount")).alias("spend"))
    )
    segment_cols = ["month_start", "currency", "customersegment"]
    per_category = (
        with_silver_weights(
            payments, accounts, customers, customer_columns=["customersegment"]
        )
        .groupBy(*segment_cols, "merchantcategory")
        .agg(
            F.sum(col("payments") * col("weight")).alias("payment_count"),
            count_distinct("customerid").alias("customer_count"),
            total(col("spend") * col("weight")).alias("spend"),
        )
    )
    segment_spend = (
        F.sum("spend").over(Window.partitionBy(*segment_cols)).cast("double")
    )
    return per_category.withColumn(
        "spend_share", col("spend").cast("double") / segment_spend
    )


def kyc_exposure(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate cash flow for each customer who has not passed KYC, by status and currency."""
    status = coalesce(normalize_code("kycstatus"), lit("unknown"))
    unverified = customers.filter(status != "passed").withColumn("check_status", status)
    cash_flows = transactions.groupBy("accountid", "currency").agg(
        *cash_flow_aggregates(), F.max("transactiondatetime").alias("last_transaction")
    )
    return (
        with_silver_weights(
            cash_flows, accounts, unverified, customer_columns=["check_status"]
        )
        .groupBy("customerid", "check_status", "currency")
        .agg(
            count("*").alias("account_count"),
            *cash_flow_rollup_aggregates(col("weight")),
            F.max("last_transaction").alias("last_transaction"),
        )
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """Group customer IDs linked transitively by National Insurance number, email or phone.

    ``group_id`` is the lowest ID in the group. IDs that share an identifier are linked only to the
    lowest of them, so the number of edges grows linearly rather than quadratically.
    """
    with ScratchDir(customers.sparkSession, "identity") as scratch:
        match_keys = scratch.keep(
            customers.filter(isnotnull("customerid"))
            .select(
                "customerid",
                posexplode_outer(_identifying_values()).alias("kind", "value"),
            )
            .filter(col("value") != "")
        )
        shared_keys = (
            match_keys.groupBy("kind", "value")
            .agg(F.min("customerid").alias("low"), F.max("customerid").alias("highest"))
            .filter(col("low") < col("highest"))
        )
        edges = skew_join(match_keys, shared_keys, ["kind", "value"]).withColumnRenamed(
            "customerid", "high"
        )
        members = connected_components(edges.filter(col("high") > col("low")))

    members = members.toDF("customerid", "group_id")
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    roots = group_sizes.withColumn("customerid", col("group_id"))
    grouped = skew_join(members, group_sizes, "group_id").unionByName(roots)
    defaults = {
        "group_id": coalesce("group_id", "customerid"),
        "group_size": coalesce("group_size", lit(1)),
    }
    return (
        _customer_ids(customers)
        .join(grouped, "customerid", "left")
        .withColumns(defaults)
    )


def _identifying_values() -> Column:
    def normalize(col_name: str) -> Column:
        return ascii_upper(replace(col_name, lit(" ")))

    digits = regexp_replace("phone", "[^0-9]", "")
    phone = when(length(digits) >= _PHONE_DIGITS, right(digits, lit(_PHONE_DIGITS)))
    return array(normalize("nationalinsurancenumber"), normalize("email"), phone)


def _customer_ids(customers: DataFrame) -> DataFrame:
    return drop_null_rows(customers, "customerid").select("customerid").distinct()
