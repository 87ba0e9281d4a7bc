"""Build the silver table by joining transactions to their accounts and customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructField, StructType

from feedlake.operators.ledger import drop_null_rows
from feedlake.scaling.joins import skew_join
from feedlake.scaling.sizes import fits_broadcast, repartition_if_small
from feedlake.schemas import ACCOUNTS, CUSTOMERS, SILVER_INPUTS, TRANSACTIONS

# Columns that would be ambiguous after the join, mapped to their names in the silver table.
_TRANSACTION_RENAMES = {"currency": "transactioncurrency"}
_ACCOUNT_RENAMES = {
    "status": "accountstatus",
    "currentbalance": "accountcurrentbalance",
    "currency": "accountcurrency",
}

SILVER_SCHEMA = StructType(
    [
        StructField(renames.get(field.name, field.name), field.dataType)
        for table, renames, foreign_key in (
            (TRANSACTIONS, _TRANSACTION_RENAMES, ACCOUNTS.key),
            (ACCOUNTS, _ACCOUNT_RENAMES, CUSTOMERS.key),
            (CUSTOMERS, {}, None),
        )
        for field in table.schema
        if field.name != foreign_key
    ]
)


def join_account_customers(
    accounts: DataFrame, customers: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join accounts to customers, dropping rows with a null or unmatched ``customerid``."""
    valid_accounts = drop_null_rows(accounts, CUSTOMERS.key)
    return skew_join(
        valid_accounts, customers, [CUSTOMERS.key, *within], right_like=customers
    )


def join_transaction_accounts(
    transactions: DataFrame,
    accounts: DataFrame,
    within: Sequence[str] = (),
    accounts_like: DataFrame | None = None,
) -> DataFrame:
    """Join transactions to accounts, dropping rows with a null or unmatched ``accountid``.

    If ``accounts`` is expensive to compute, pass ``accounts_like`` to be scanned for duplicate
    keys instead.
    """
    return skew_join(
        drop_null_rows(transactions, ACCOUNTS.key).withColumnsRenamed(
            _TRANSACTION_RENAMES
        ),
        accounts.withColumnsRenamed(_ACCOUNT_RENAMES),
        [ACCOUNTS.key, *within],
        right_like=accounts if accounts_like is None else accounts_like,
    )


def build_transaction_details(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join transactions, accounts and customers into the 34 silver columns.

    Nothing is filtered or deduplicated, so duplicate keys multiply rows. ``within`` lists
    additional join keys, which come first in the output.

    Transactions, by far the largest table, are shuffled at most once: a small accounts table is
    broadcast, and a large one is joined to customers first.
    """
    transactions, accounts, customers = (
        df.select(*table.columns, *within)
        for table, df in zip(
            SILVER_INPUTS, (transactions, accounts, customers), strict=True
        )
    )
    if fits_broadcast(accounts):
        transaction_accounts = join_transaction_accounts(
            repartition_if_small(transactions), accounts, within
        )
        joined = join_account_customers(transaction_accounts, customers, within)
    else:
        account_customers = join_account_customers(accounts, customers, within)
        joined = join_transaction_accounts(
            transactions, account_customers, within, accounts_like=accounts
        )
    return joined.select(*within, *SILVER_SCHEMA.names)


def sort_for_storage(details: DataFrame, *partition_by: str) -> DataFrame:
    """Sort silver rows by account within partitions, so the 24 repeated columns compress well."""
    return details.sortWithinPartitions(*partition_by, ACCOUNTS.key)


def with_silver_weights(
    totals: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    account_columns: Sequence[str] = (),
    customer_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``customerid``, the requested columns and a ``weight`` to totals per ``accountid``.

    The weight is the join fan-out: the number of matching silver rows per transaction. Weighted
    totals therefore equal the totals of the silver table, without joining individual transactions.
    """
    account_counts = (
        drop_null_rows(accounts, ACCOUNTS.key, CUSTOMERS.key)
        .groupBy(ACCOUNTS.key, CUSTOMERS.key, *account_columns)
        .agg(count("*").alias("account_rows"))
    )
    customer_counts = customers.groupBy(CUSTOMERS.key, *customer_columns).agg(
        count("*").alias("customer_rows")
    )
    weights = (
        skew_join(account_counts, customer_counts, CUSTOMERS.key, keys_like=accounts)
        .withColumn("weight", col("account_rows") * col("customer_rows"))
        .drop("account_rows", "customer_rows")
    )
    return skew_join(weights, totals, ACCOUNTS.key, keys_like=accounts)


def get_account_customer_pairs(accounts: DataFrame) -> DataFrame:
    """Return the distinct ``accountid`` and ``customerid`` pairs in which neither is null."""
    key_columns = [ACCOUNTS.key, CUSTOMERS.key]
    return drop_null_rows(accounts, *key_columns).select(key_columns).distinct()
