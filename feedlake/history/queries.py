"""Entry points that run the history jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.history import as_of, changes
from feedlake.schemas import ACCOUNTS, CUSTOMERS
from feedlake.sources.dataset import Dataset


def accounts_day_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily account extract with the previous one and list the changed columns."""
    return changes.compare_daily_extracts(
        Dataset(spark, data_dir).account_updates(), ACCOUNTS
    )


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit trail of every changed customer field, with its old and new value."""
    dataset = Dataset(spark, data_dir)
    versions = changes.build_versions(
        dataset.table("customers"), dataset.customer_updates(), CUSTOMERS
    )
    return dataset.publish(
        changes.build_change_log(versions, CUSTOMERS), "customer_change_log"
    )


def accounts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 account history, with the validity period of each version."""
    dataset = Dataset(spark, data_dir)
    versions = changes.build_versions(
        dataset.table("accounts"), dataset.account_updates(), ACCOUNTS
    )
    key, *tracked_columns = ACCOUNTS.columns
    return dataset.publish(
        changes.history(versions, key, tracked_columns), "accounts_history"
    )


def transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its account and customer as of the transaction date."""
    dataset = Dataset(spark, data_dir)
    tables = dataset.stored("transactions", "accounts", "customers")
    return as_of.transactions_as_of(
        *tables, dataset.account_updates(), dataset.customer_updates()
    )


def branch_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all accounts and sum their balances by branch and currency as of each extract date."""
    dataset = Dataset(spark, data_dir)
    return as_of.branch_daily_positions(
        dataset.table("accounts"), dataset.account_updates()
    )
