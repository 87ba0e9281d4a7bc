"""Queries that run a streaming job on all available data in a directory and return its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.audits.loads import count_rows_per_file
from feedlake.plans.raw_load import SOURCE_COLUMNS
from feedlake.plans.silver import SILVER_TABLE
from feedlake.schemas import ACCOUNTS, DATE, ID, TRANSACTIONS, extend_schema
from feedlake.sources.bronze import BronzeStore
from feedlake.sources.dataset import STORED_PREFIX, Dataset
from feedlake.streaming import jobs


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed files into the bronze tables and return row counts per table and file."""
    with Dataset(spark, data_dir) as data:
        store = BronzeStore(spark, data.new_location("bronze"))
        jobs.ingest_feed(
            spark, data.feed_files(), store, data.new_location("checkpoint")
        )
        return count_rows_per_file(
            spark, store.read_all(store.tables()), SOURCE_COLUMNS
        )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the silver table from a stream of transactions."""
    data = Dataset(spark, data_dir)
    store = data.new_store()
    jobs.stream_to_silver(
        _read_transaction_stream(data),
        data.bank,
        store,
        data.new_location("checkpoint"),
    )
    return store.read(SILVER_TABLE)


def stream_accounts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of extract rows into the accounts table."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(ACCOUNTS.name)
    schema = extend_schema(ACCOUNTS.schema, feed_date=DATE, update_no=ID)
    updates = data.stream("account_updates", schema)
    jobs.upsert_extracts(updates, store, ACCOUNTS, data.new_location("checkpoint"))
    return store.read(ACCOUNTS.name, schema)


def stream_transactions_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of transactions and store the distinct rows."""
    data = Dataset(spark, data_dir)
    store = data.new_store()
    jobs.append_distinct(
        _read_transaction_stream(data),
        store,
        TRANSACTIONS,
        data.new_location("checkpoint"),
    )
    return store.read(TRANSACTIONS.name)


def stream_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a transaction stream into hourly counts and amounts per channel and currency."""
    data = Dataset(spark, data_dir)
    store = data.working_copy()
    jobs.update_channel_totals(
        _read_transaction_stream(data), store, data.new_location("checkpoint")
    )
    return jobs.channel_totals_table(store).read()


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's latest and lowest balance from a stream of transactions."""
    data = Dataset(spark, data_dir)
    store = data.working_copy()
    jobs.track_balances(
        _read_transaction_stream(data), store, data.new_location("checkpoint")
    )
    return jobs.balances_table(store).read()


def _read_transaction_stream(data: Dataset) -> DataFrame:
    return data.stream(STORED_PREFIX + TRANSACTIONS.name, TRANSACTIONS.schema)
