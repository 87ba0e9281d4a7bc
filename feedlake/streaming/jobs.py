"""Streaming jobs whose output is independent of arrival order, batch boundaries and restarts.

Each job blocks until its query terminates; see :func:`feedlake.streaming.sinks.run_stream` for
``checkpoint`` and ``trigger_interval``. No job sets a watermark, because a bank cannot drop
late-arriving rows. State is bounded by the number of accounts or hours instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedlake.files import Folder
from feedlake.functions.money import cash_flow_aggregates
from feedlake.functions.times import truncate_to_hour
from feedlake.operators.ledger import last_entry, filter_with_balance, drop_null_rows
from feedlake.operators.versions import max_row_per_key, prune_by_id_range, upsert
from feedlake.plans.raw_load import load_raw
from feedlake.plans.silver import append_to_silver
from feedlake.schemas import EXTRACT_ORDER, TableSpec
from feedlake.sources.bronze import BronzeStore
from feedlake.sources.feeds import read_feed, report_skipped, watch_feed
from feedlake.sources.stores import FolderStore, SwapStore, TableStore
from feedlake.streaming.sinks import LiveTable, run_stream

_HOUR_KEY = ("hour_start", "channel", "currency")


def ingest_feed(
    spark: SparkSession,
    landing_dir: str,
    target: BronzeStore | str,
    checkpoint: str,
    trigger_interval: str | None = None,
    files_per_batch: int = 10_000,
) -> None:
    """Run the raw load exactly once for each text file that arrives under ``landing_dir``.

    Files must appear atomically, for example by being moved into the directory. The stream tracks
    file paths and each micro-batch reads its files as a feed, so sections never span batches.
    Names starting with ``_`` or ``.`` are treated as incomplete; any present at startup are logged.
    """
    report_skipped(folder := Folder(spark, landing_dir), folder.hidden())

    def load_batch(files_df: DataFrame, batch_label: str) -> None:
        if paths := [file.path for file in files_df.collect()]:
            with read_feed(spark, landing_dir, only=paths) as feed:
                load_raw(spark, feed, target, load_id=batch_label)

    run_stream(
        watch_feed(spark, landing_dir, files_per_batch),
        load_batch,
        checkpoint,
        trigger_interval,
    )


def stream_to_silver(
    transactions: DataFrame,
    source: TableStore,
    target: FolderStore,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Enrich incoming transactions from the current dimension tables and append them to silver.

    Replaying a micro-batch is a no-op. If source and target are the same store, the transactions
    are also written to it; see :func:`feedlake.plans.silver.append_to_silver`.
    """

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        append_to_silver(batch_df, source, target, batch_label)

    run_stream(transactions, append_batch, checkpoint, trigger_interval)


def append_distinct(
    stream_df: DataFrame,
    store: TableStore,
    table: TableSpec,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Append incoming rows that are not yet in the table, however late a duplicate arrives.

    Deduplicating against the table itself avoids unbounded streaming state and makes micro-batch
    replays idempotent. Only the batch's ID range is read.
    """

    def append_batch(batch_df: DataFrame, _: str) -> None:
        new_df = batch_df.select(table.columns).distinct()
        if store.exists(table.name):
            existing_df = prune_by_id_range(store.read(table.name), batch_df, table.key)
            join_conditions = [
                new_df[name].eqNullSafe(existing_df[name]) for name in table.columns
            ]
            new_df = new_df.join(existing_df, join_conditions, "left_anti")
        store.append(new_df, table.name)

    run_stream(stream_df, append_batch, checkpoint, trigger_interval)


def get_upsert_table(store: SwapStore, table: TableSpec) -> LiveTable:
    """Return an upsert target, such as accounts, that keeps the latest extract row per ID."""

    def merge(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return upsert(existing_df, changes_df, table.key, EXTRACT_ORDER)

    return LiveTable(store, table.name, [table.key], merge)


def upsert_extracts(
    updates: DataFrame,
    store: SwapStore,
    table: TableSpec,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Upsert extract rows into :func:`get_upsert_table`, handling late and duplicate rows."""
    changes_df = updates.select(*table.columns, *EXTRACT_ORDER)
    get_upsert_table(store, table).follow(
        changes_df, checkpoint, trigger_interval, "append"
    )


def channel_totals_table(store: SwapStore) -> LiveTable:
    """Return the table of counts and amounts per hour, channel and currency.

    Merges keep the row with the highest transaction count for each key.
    """

    def merge(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return max_row_per_key(
            existing_df.unionByName(changes_df), _HOUR_KEY, ["transaction_count"]
        )

    return LiveTable(store, "channel_totals", _HOUR_KEY, merge)


def update_channel_totals(
    transactions: DataFrame,
    store: SwapStore,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Update :func:`channel_totals_table`. Late rows count towards their event-time hour."""
    totals_df = (
        drop_null_rows(transactions, "transactiondatetime")
        .withColumn("hour_start", truncate_to_hour("transactiondatetime"))
        .groupBy(*_HOUR_KEY)
        .agg(*cash_flow_aggregates())
    )
    channel_totals_table(store).follow(totals_df, checkpoint, trigger_interval)


def balances_table(store: SwapStore) -> LiveTable:
    """Return the table of latest and lowest balances per account.

    Merges keep the row with the highest transaction count for each account.
    """

    def merge(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return upsert(existing_df, changes_df, "accountid", ["transaction_count"])

    return LiveTable(store, "account_balances", ["accountid"], merge)


def track_balances(
    transactions: DataFrame,
    store: SwapStore,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Update :func:`balances_table` from transactions that may arrive out of order.

    This uses an aggregation rather than a per-account state function, so rows are partially
    aggregated before the shuffle and a hot account does not overload the task holding its state.
    """
    latest_entry = last_entry()
    balances_df = (
        filter_with_balance(transactions)
        .groupBy("accountid")
        .agg(
            latest_entry["transactiondatetime"].alias("last_time"),
            latest_entry["transactionid"].alias("last_id"),
            latest_entry["balanceafter"].alias("balance"),
            F.min("balanceafter").alias("lowest_balance"),
            count("*").alias("transaction_count"),
        )
    )
    balances_table(store).follow(balances_df, checkpoint, trigger_interval)
