"""End-to-end pipelines from feed text files to the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedlake.operators.conform import conform_to_schema
from feedlake.operators.details import sort_for_storage, build_transaction_details
from feedlake.plans.merges import merge_feed
from feedlake.plans.silver import SILVER_TABLE, updating_silver
from feedlake.plans.staging import LoadReport, split_typed
from feedlake.scaling.concurrency import map_concurrently
from feedlake.schemas import (
    ACCOUNTS,
    BANK_TABLES,
    CUSTOMERS,
    DATE,
    SILVER_INPUTS,
    TRANSACTIONS,
    TableSpec,
    extend_schema,
)
from feedlake.sources.outline import Feed
from feedlake.sources.stores import FolderStore, SwapStore, as_store


def feed_to_silver(
    spark: SparkSession, feed: Feed | str, target: FolderStore | str
) -> LoadReport:
    """Load a feed into the typed tables and the silver table, partitioned by delivery.

    Each delivery overwrites its own ``feed_date=<date>`` partition, so any number of deliveries
    can be processed in one pass without affecting other partitions. Rows are never joined across
    deliveries. The target is rejected if its tables use a different partition layout.
    """
    store = as_store(spark, target)
    for name in (SILVER_TABLE, *(table.name for table in BANK_TABLES)):
        store.require_layout(name, "feed_date")
    with split_typed(spark, feed, BANK_TABLES) as split:
        feed_dates = split.deliveries()

        def write_table(table: TableSpec) -> None:
            df = conform_to_schema(split.rows(table.name), table.schema, ["feed_date"])
            row_count = split.row_counts().get(table.name, 0)
            store.overwrite_partitions(
                df, table.name, "feed_date", feed_dates, expect=row_count
            )

        split.stage_minor_tables()
        map_concurrently(spark, write_table, split.largest_first(BANK_TABLES))
        report = split.report()

    partition_filter = col("feed_date").isin(feed_dates)
    inputs = [
        read_deliveries(store, t.name, t.schema).filter(partition_filter)
        for t in SILVER_INPUTS
    ]
    details = sort_for_storage(
        build_transaction_details(*inputs, within=["feed_date"]), "feed_date"
    )
    store.overwrite_partitions(details, SILVER_TABLE, "feed_date", feed_dates)
    return report


def read_deliveries(store: FolderStore, name: str, schema: StructType) -> DataFrame:
    """Read ``feed_date`` and the ``schema`` columns of a table from :func:`feed_to_silver`."""
    return store.read(name, extend_schema(schema, feed_date=DATE)).select(
        "feed_date", *schema.names
    )


def run_daily(
    spark: SparkSession, feed: Feed | str, target: SwapStore | str
) -> LoadReport:
    """Run the daily job: upsert accounts and customers, append new transactions, update silver.

    Write volume scales with the day's changes. Every step is idempotent, so an interrupted job
    can safely be rerun.
    """
    store = as_store(spark, target, SwapStore)
    tables_by_mode = {"upserted": [ACCOUNTS, CUSTOMERS], "appended": [TRANSACTIONS]}
    with updating_silver(store) as record_changes:
        return merge_feed(
            spark, feed, store, **tables_by_mode, on_change=record_changes
        )
