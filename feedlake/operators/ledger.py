"""Helpers for processing transactions as an ordered ledger per account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from feedlake.scaling.blocks import assign_blocks

#: The sort order of an account's running balances.
BALANCE_ORDER = ("transactiondatetime", "transactionid", "balanceafter")


def distinct_entries(
    transactions: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Select distinct, non-null ``keys`` and ``order_by`` values and assign blocks for a scan."""
    non_null_df = drop_null_rows(transactions, *keys, *order_by).select(
        *keys, *order_by
    )
    return assign_blocks(non_null_df.distinct(), keys, order_by, like=non_null_df)


def filter_with_balance(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-null account, timestamp and balance."""
    return drop_null_rows(
        transactions, "accountid", "transactiondatetime", "balanceafter"
    )


def last_entry() -> Column:
    """Aggregate a group to the :data:`BALANCE_ORDER` columns of its latest transaction."""
    return F.max(struct(*BALANCE_ORDER))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
