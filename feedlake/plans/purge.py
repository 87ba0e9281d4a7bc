"""Purge former customers from the stored bank tables and the silver table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, isnotnull

from feedlake.functions.times import day_of
from feedlake.operators.ledger import drop_null_rows
from feedlake.plans.merges import INSERTED
from feedlake.plans.silver import SILVER_TABLE
from feedlake.scaling.concurrency import map_concurrently
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import ScratchDir
from feedlake.schemas import ACCOUNTS, CARDS, CUSTOMERS, TRANSACTIONS
from feedlake.sources.stores import FolderStore

#: Maps each table to purge to the id column used to delete its rows.
PURGE_KEYS = {
    CUSTOMERS.name: CUSTOMERS.key,
    ACCOUNTS.name: CUSTOMERS.key,
    CARDS.name: ACCOUNTS.key,
    TRANSACTIONS.name: ACCOUNTS.key,
    TRANSACTIONS.name + INSERTED: ACCOUNTS.key,
    SILVER_TABLE: CUSTOMERS.key,
}

_PENDING_PURGE = "purge_under_way"


def purge_former_customers(
    store: FolderStore, loans: DataFrame, closed_before: datetime.date
) -> dict[str, int]:
    """Delete customers with no loans whose accounts were all closed before ``closed_before``.

    Also deletes their accounts and silver rows, and the cards and transactions of accounts held
    only by such customers. Each table is rewritten and its previous version overwritten, so no
    file retains a deleted row. The ids to purge are checkpointed until all tables are done, because
    they cannot be recomputed from partially purged tables. If interrupted, the next call resumes
    the pending purge. Returns the number of rows deleted per table.
    """
    if not store.exists(_PENDING_PURGE) or store.read(_PENDING_PURGE).isEmpty():
        with ScratchDir(store.spark, "purge") as scratch:
            store.overwrite(
                _find_ids_to_purge(store, loans, closed_before, scratch), _PENDING_PURGE
            )
    pending_ids = store.read(_PENDING_PURGE)

    def purge_table(name: str) -> int:
        df, key = store.read(name), PURGE_KEYS[name]
        count_before = df.count()
        ids = drop_null_rows(pending_ids, key).select(key)
        store.overwrite(skew_join(df, ids, key, "left_anti"), name)
        store.forget_previous(name)
        return count_before - store.read(name).count()

    existing_tables = list(filter(store.exists, PURGE_KEYS))
    deleted_counts = dict(
        zip(
            existing_tables,
            map_concurrently(store.spark, purge_table, existing_tables),
            strict=True,
        )
    )
    store.overwrite(pending_ids.limit(0), _PENDING_PURGE)
    store.forget_previous(_PENDING_PURGE)
    return deleted_counts


def _find_ids_to_purge(
    store: FolderStore,
    loans: DataFrame,
    closed_before: datetime.date,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the ids to purge, with either ``customerid`` or ``accountid`` set on each row."""
    accounts = store.read(ACCOUNTS.name)
    customer_key = CUSTOMERS.key
    account_key = ACCOUNTS.key
    is_closed = (day_of("closedate") < closed_before).eqNullSafe(True)
    customers_to_purge = scratch.keep(
        accounts.groupBy(customer_key)
        .agg(bool_and(is_closed).alias("due"))
        .filter("due")
        .join(
            store.read(CUSTOMERS.name).select(customer_key).distinct(),
            customer_key,
            "left_semi",
        )
        .join(loans.select(customer_key).distinct(), customer_key, "left_anti")
    )
    account_holders = drop_null_rows(accounts, account_key).select(
        account_key, customer_key
    )
    accounts_to_purge = (
        skew_join(account_holders, customers_to_purge, customer_key, "left")
        .groupBy(account_key)
        .agg(bool_and(isnotnull("due")).alias("due"))
        .filter("due")
    )
    return customers_to_purge.unionByName(
        accounts_to_purge, allowMissingColumns=True
    ).drop("due")
