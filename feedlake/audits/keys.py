"""Audits of primary and foreign keys that the source does not enforce, and their effect on joins.

Tables are passed as a mapping from declared names, such as ``"accounts"``, to DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from feedlake.functions.money import total
from feedlake.scaling.concurrency import map_concurrently
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import ScratchDir
from feedlake.scaling.sizes import fits_broadcast, fits_one_task
from feedlake.schemas import FOREIGN_KEYS, TableSpec
from feedlake.sources.stores import TableStore


def find_orphan_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Mapping[str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Find foreign key values missing from their parent table, with the row count for each.

    Each table is scanned once for all of its foreign keys. Ids are aggregated before the join,
    so a hot key costs no more than a rare one.
    """
    references = []
    for name, table_fks in foreign_keys.items():
        fk_structs = [
            struct(lit(col), lit(parent), F.col(col) + 0)
            for col, parent in table_fks.items()
        ]
        references.append(tables[name].select(lit(name), inline(array(*fk_structs))))
    reference_counts = (
        reduce(DataFrame.union, references)
        .toDF("table_name", "column_name", "parent", "missing_id")
        .filter(isnotnull("missing_id"))
        .groupBy("table_name", "column_name", "parent", "missing_id")
        .agg(count("*").alias("row_count"))
    )
    parents = sorted(
        {parent for table_fks in foreign_keys.values() for parent in table_fks.values()}
    )
    key_dfs = [
        tables[name].select(lit(name), tables[name].columns[0]) for name in parents
    ]
    parent_keys = (
        reduce(DataFrame.union, key_dfs).toDF("parent", "missing_id").distinct()
    )
    orphans = reference_counts.join(parent_keys, ["parent", "missing_id"], "left_anti")
    return orphans.select("table_name", "column_name", "missing_id", "row_count")


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null or duplicate keys, with the total and distinct row counts for each.

    A table's key is its first column.
    """
    spark = next(iter(tables.values())).sparkSession

    def count_row_copies(name: str) -> DataFrame:
        df, key = tables[name], tables[name].columns[0]
        if not fits_one_task(df):
            _, df = _split_by_key_uniqueness(df, key, ScratchDir(spark, "keys"))
        return df.groupBy(df.columns).count().select(lit(name), key, "count")

    return (
        reduce(DataFrame.union, map_concurrently(spark, count_row_copies, tables))
        .toDF("table_name", "key_value", "copies")
        .groupBy("table_name", "key_value")
        .agg(F.sum("copies").alias("row_count"), count("*").alias("variants"))
        .filter((F.col("row_count") > 1) | isnull("key_value"))
    )


def deduplicate(df: DataFrame, table: TableSpec, store: TableStore) -> None:
    """Remove the duplicates that repeated appends have left in a table.

    The table is overwritten with the greatest row per id, along with the id's total row count
    (``copies``) and distinct row count (``variants``). Rows with a null id, and rows that differ
    from the retained row, go to ``<table>_quarantine`` with their ``copies`` and a ``reason``.
    """
    key = table.key
    row_struct = struct(*table.columns)
    with ScratchDir(store.spark, "deduplicate") as scratch:
        unique_rows, candidates = _split_by_key_uniqueness(
            df.select(table.columns), key, scratch
        )
        distinct = scratch.keep(
            candidates.groupBy(table.columns).agg(count("*").alias("copies"))
        )
        keyed_rows = distinct.filter(isnotnull(key))
        max_rows = keyed_rows.groupBy(key).agg(
            F.max(row_struct).alias("winner"),
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
        )
        deduped = max_rows.select("winner.*", "copies", "variants")
        store.overwrite(
            deduped.union(unique_rows.selectExpr("*", "1L", "1L")), table.name
        )

        with_conflicts = store.read(table.name).filter(F.col("variants") > 1)
        retained = scratch.keep(with_conflicts.select(key, row_struct.alias("winner")))
        rejected = (
            skew_join(keyed_rows, retained, key)
            .filter(row_struct != F.col("winner"))
            .drop("winner")
        )
        quarantined = rejected.withColumn("reason", lit("conflict")).unionByName(
            distinct.filter(isnull(key)).withColumn("reason", lit("no_id"))
        )
        store.overwrite(quarantined, f"{table.name}_quarantine")


def reconcile_silver_join(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare the silver join's input and output row counts and amounts by outcome and currency.

    The join itself is not run: each account's totals are multiplied by its match count.
    """
    customer_counts = customers.groupBy("customerid").agg(count("*").alias("holders"))
    match_counts = (
        skew_join(
            accounts.select("accountid", "customerid"),
            customer_counts,
            "customerid",
            "left",
        )
        .groupBy("accountid")
        .agg(coalesce(F.sum("holders"), lit(0)).alias("matches"))
    )
    account_totals = transactions.groupBy("accountid", "currency").agg(
        count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    fanout = coalesce("matches", lit(0))
    outcome = (
        when(isnull("accountid"), "null_account")
        .when(isnull("matches"), "unknown_account")
        .when(fanout == 0, "no_customer")
        .when(fanout == 1, "joined")
        .otherwise("multiplied")
    )
    return (
        account_totals.join(match_counts, "accountid", "left")
        .groupBy(outcome.alias("outcome"), "currency")
        .agg(
            F.sum("rows").alias("transaction_rows"),
            F.sum(F.col("rows") * fanout).alias("silver_rows"),
            total("amount").alias("transaction_amount"),
            total(F.col("amount") * fanout).alias("silver_amount"),
        )
    )


def _split_by_key_uniqueness(
    df: DataFrame, key: str, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows known to have a unique, non-null key and the remaining rows.

    Counting shuffles only the keys. In the usual case of few duplicates, most of the table is never
    shuffled. If there are too many duplicate keys to broadcast, all rows are returned as remaining.
    """
    counts = df.groupBy(F.col(key).alias("repeated")).count()
    invalid_keys = scratch.keep(
        counts.filter("count > 1 OR repeated IS NULL").drop("count")
    )
    if not fits_broadcast(invalid_keys):
        return df.limit(0), df
    condition = equal_null(key, "repeated")
    broadcast_keys = broadcast(invalid_keys)
    return df.join(broadcast_keys, condition, "left_anti"), df.join(
        broadcast_keys, condition, "left_semi"
    )
