"""Build and refresh the silver table, ``customer_transaction_details``.

All jobs share one storage layout, so they can run in any order. The table records the state of the
transactions, accounts and customers that it reflects. If it is in sync with those source tables, a
job writes only the rows affected by its own change. If it is out of sync, because a job was
interrupted or another writer modified the source tables, the job rebuilds it.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.constants import inline_table
from feedlake.operators.details import sort_for_storage, build_transaction_details
from feedlake.plans.merges import apply_extracts, read_or_empty
from feedlake.scaling.concurrency import map_concurrently
from feedlake.scaling.joins import prefilter_by_keys, skew_join
from feedlake.scaling.scratch import ScratchDir
from feedlake.schemas import ACCOUNTS, CUSTOMERS, SILVER_INPUTS, TRANSACTIONS, TableSpec
from feedlake.sources.stores import FolderStore, TableStore, as_store

log = logging.getLogger(__name__)

SILVER_TABLE = "customer_transaction_details"


def build_silver(
    spark: SparkSession, source: TableStore | str, target: TableStore | str
) -> None:
    """Overwrite the silver table from the stored transactions, accounts and customers."""
    source = as_store(spark, source)
    source_dfs = source.read_all(table.name for table in SILVER_INPUTS)
    _rebuild_silver(list(source_dfs.values()), source, as_store(spark, target))


def refresh_silver(
    store: FolderStore, account_updates: DataFrame, customer_updates: DataFrame
) -> None:
    """Upsert account and customer extracts and propagate the changes to the silver table.

    Only the transactions of affected accounts are rejoined and rewritten. Rows are added for
    late-arriving accounts or customers, and removed when an account no longer has a customer.
    The refresh is idempotent and produces the same result as a full rebuild.
    """
    with updating_silver(store) as record_changes:

        def apply_extract(extract: tuple[TableSpec, DataFrame]) -> None:
            apply_extracts(store, *extract)
            record_changes(*extract)

        extracts = [(ACCOUNTS, account_updates), (CUSTOMERS, customer_updates)]
        map_concurrently(store.spark, apply_extract, extracts)


def append_to_silver(
    transactions: DataFrame, source: TableStore, target: FolderStore, label: str
) -> None:
    """Append transactions joined to the source's current accounts and customers.

    The append is idempotent per ``label``. If source and target are the same store, the rows are
    also appended to its transactions table so that a later refresh or rebuild retains them, and
    the silver table is built first if it is missing.
    """
    same_store = source.address() == target.address()
    if same_store and target.has_label(TRANSACTIONS.name, label):
        return
    if same_store and not target.exists(SILVER_TABLE):
        _rebuild_silver(
            [read_or_empty(target, table) for table in SILVER_INPUTS], target, target
        )
    in_sync = same_store and target.has_flag(SILVER_TABLE, _step(target, target))
    dimensions = source.read_all([ACCOUNTS.name, CUSTOMERS.name])
    with ScratchDir(transactions.sparkSession, "book") as scratch:
        details = _build_batch_details(transactions, *dimensions.values(), scratch)
        target.amend(sort_for_storage(details), SILVER_TABLE, label=label)
    if same_store:
        target.amend(
            transactions.select(TRANSACTIONS.columns), TRANSACTIONS.name, label=label
        )
    if in_sync:
        target.set_flag(SILVER_TABLE, _step(target, target))


@contextmanager
def updating_silver(
    store: FolderStore,
) -> Iterator[Callable[[TableSpec, DataFrame], None]]:
    """Track source table changes in a ``with`` block and update the silver table afterwards.

    Yields a callback to invoke once per table with the upserted accounts or customers, or the
    appended transactions.
    """
    spark = store.spark
    store.require_layout(SILVER_TABLE)
    in_sync = store.has_flag(SILVER_TABLE, _step(store, store))
    changes = {
        table.name: inline_table(spark, [], table.schema) for table in SILVER_INPUTS
    }
    with ScratchDir(spark, "refresh") as scratch:

        def record_changes(table: TableSpec, df: DataFrame) -> None:
            if in_sync:
                keep_all_columns = table is TRANSACTIONS
                changes[table.name] = (
                    df if keep_all_columns else scratch.keep(df.select(table.key))
                )

        yield record_changes
        source_dfs = map_concurrently(
            spark, lambda table: read_or_empty(store, table), SILVER_INPUTS
        )
        if in_sync:
            _update_silver_incrementally(store, source_dfs, changes, scratch)
        else:
            log.info(
                "The silver table does not reflect the stored book, so it is rebuilt"
            )
            _rebuild_silver(source_dfs, store, store)


def _rebuild_silver(
    source_dfs: list[DataFrame], source: TableStore, target: TableStore
) -> None:
    details = sort_for_storage(build_transaction_details(*source_dfs))
    if not isinstance(target, FolderStore):
        target.overwrite(details, SILVER_TABLE)
        return
    target.require_layout(SILVER_TABLE)
    target.rewrite(details, SILVER_TABLE)
    if isinstance(source, FolderStore):
        target.set_flag(SILVER_TABLE, _step(source, target))


def _update_silver_incrementally(
    store: FolderStore,
    source_dfs: list[DataFrame],
    changes: dict[str, DataFrame],
    scratch: ScratchDir,
) -> None:
    """Replace rows whose account or customer changed, and append any other new transactions."""
    transactions, accounts, customers = source_dfs
    customer_accounts = skew_join(
        accounts, changes[CUSTOMERS.name].distinct(), CUSTOMERS.key, "left_semi"
    )
    account_ids = customer_accounts.select(ACCOUNTS.key).union(
        changes[ACCOUNTS.name].select(ACCOUNTS.key)
    )
    affected_ids = scratch.keep(account_ids.distinct())
    affected_accounts = scratch.keep(
        skew_join(accounts, affected_ids, ACCOUNTS.key, "left_semi")
    )
    account_holders = prefilter_by_keys(
        customers, affected_accounts, CUSTOMERS.key, scratch
    )
    details = build_transaction_details(
        transactions, affected_accounts, account_holders
    )
    if not changes[TRANSACTIONS.name].isEmpty():
        other_transactions = skew_join(
            changes[TRANSACTIONS.name], affected_ids, ACCOUNTS.key, "left_anti"
        )
        details = details.union(
            _build_batch_details(other_transactions, accounts, customers, scratch)
        )
    store.amend(sort_for_storage(details), SILVER_TABLE, replacing=affected_ids)
    store.set_flag(SILVER_TABLE, _step(store, store))


def _build_batch_details(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    accounts = prefilter_by_keys(accounts, transactions, ACCOUNTS.key, scratch)
    account_holders = prefilter_by_keys(customers, accounts, CUSTOMERS.key, scratch)
    return build_transaction_details(transactions, accounts, account_holders)


def _step(source: FolderStore, target: FolderStore) -> str:
    """Return the sync flag name, a hash of the current source and silver table states."""
    states = [
        *(source.state(table.name) for table in SILVER_INPUTS),
        target.state(SILVER_TABLE),
    ]
    return "in-step-" + hashlib.sha256(" ".join(states).encode()).hexdigest()
