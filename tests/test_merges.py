"""Tests for the output, idempotency and failure recovery of merge and silver table jobs."""

from __future__ import annotations

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, xxhash64

from feedlake.functions.constants import inline_table
from feedlake.operators.details import SILVER_SCHEMA, build_transaction_details
from feedlake.operators.versions import prune_by_id_range
from feedlake.plans import queries
from feedlake.plans.chains import feed_to_silver, read_deliveries, run_daily
from feedlake.plans.merges import apply_extracts, read_last_inserted, merge_feed
from feedlake.plans.purge import purge_former_customers
from feedlake.plans.silver import (
    SILVER_TABLE,
    append_to_silver,
    build_silver,
    refresh_silver,
)
from feedlake.plans.typed_load import load_typed
from feedlake.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    DATE,
    ID,
    SILVER_INPUTS,
    TRANSACTIONS,
    extend_schema,
)
from feedlake.session import session_settings
from feedlake.sources.dataset import Dataset
from feedlake.sources.stores import FolderStore, PartitionLayoutError, SwapStore
from tests.helpers import (
    to_multiset,
    list_data_files,
    logged_events,
    section,
    create_dataframe,
    sum_task_metric,
)

JOIN_KEYS = ("transactionid", "accountid", "customerid")


@pytest.fixture
def store(spark, tmp_path):
    """Return a store where customer n owns account n (1-4) and transaction n references account n (1-5)."""
    swap_store = SwapStore(spark, str(tmp_path / "book"))
    for table, count in zip(SILVER_INPUTS, (5, 4, 4), strict=True):
        rows = [dict.fromkeys(JOIN_KEYS, n) for n in range(1, count + 1)]
        swap_store.overwrite(create_dataframe(spark, table.schema, *rows), table.name)
    return swap_store


def create_extract(spark, table, *rows):
    versioned_rows = [
        {"feed_date": "2025-12-01", "update_no": n, **row} for n, row in enumerate(rows)
    ]
    return create_dataframe(
        spark,
        extend_schema(table.schema, feed_date=DATE, update_no=ID),
        *versioned_rows,
    )


def test_silver_join_drops_unmatched_keys_and_fans_out_on_duplicates(spark):
    transactions = [{"accountid": n, "currency": "EUR"} for n in (None, 1, 2, 3, 9)]
    closed_account = {
        "accountid": 1,
        "customerid": 1,
        "status": "Closed",
        "currency": "GBP",
    }
    details_df = build_transaction_details(
        create_dataframe(spark, TRANSACTIONS.schema, *transactions),
        create_dataframe(
            spark,
            ACCOUNTS.schema,
            closed_account,
            closed_account,
            {"accountid": 2, "customerid": 9},
            {},
        ),
        create_dataframe(spark, CUSTOMERS.schema, {"customerid": 1}, {}),
    )
    assert len(details_df.columns) == 34
    actual = to_multiset(
        details_df,
        "accountid",
        "transactioncurrency",
        "accountcurrency",
        "accountstatus",
    )
    assert actual == to_multiset([(1, "EUR", "GBP", "Closed")] * 2)


def test_daily_run_is_idempotent(spark, store, deliver):
    feed = deliver(
        a=section(TRANSACTIONS, "1|2", "6|5", "6|1", "|1")
        + section(ACCOUNTS, "5|1", "4|9"),
        b=section(ACCOUNTS, "5|7") + section(CUSTOMERS, "7"),
    )
    for expected_inserts in ([(6, 5, "a")], []):
        assert run_daily(spark, feed, store).rows["transactions"] == len(
            expected_inserts
        )
        inserted_df = read_last_inserted(store, TRANSACTIONS)
        assert to_multiset(
            inserted_df, "transactionid", "accountid", "file_name"
        ) == to_multiset(expected_inserts)
        assert store.read("transactions").count() == 6
        expected = [(1, 1, 1), (2, 2, 2), (3, 3, 3), (5, 5, 7), (6, 5, 7)]
        assert to_multiset(store.read(SILVER_TABLE), *JOIN_KEYS) == to_multiset(
            expected
        )


def test_daily_run_initializes_empty_store(spark, deliver, tmp_path):
    for text in (
        section(ACCOUNTS, "1|1"),
        section(TRANSACTIONS, "1|1") + section(CUSTOMERS, "1"),
    ):
        run_daily(spark, deliver(a=text), str(tmp_path))
    assert to_multiset(
        FolderStore(spark, str(tmp_path)).read(SILVER_TABLE), *JOIN_KEYS
    ) == to_multiset([(1, 1, 1)])


def test_upsert_applies_corrected_file_and_ignores_older_file(spark, store, deliver):
    for name, customer_id in (("2026-01-02", 8), ("2026-01-02", 7), ("2026-01-01", 9)):
        feed = deliver(**{name: section(ACCOUNTS, f"1|{customer_id}")})
        merge_feed(spark, feed, store, upserted=[ACCOUNTS])
    assert to_multiset(
        store.read("accounts").filter("accountid = 1"), "customerid"
    ) == to_multiset([(7,)])


def test_late_arriving_extract_does_not_overwrite_newer_row(spark, store):
    newer_row = {"customerid": 1, "feed_date": "2025-12-05", "town": None}
    late_row = {
        "customerid": 1,
        "feed_date": "2025-12-02",
        "town": "Old Town",
        "update_no": 99,
    }
    for row in (newer_row, late_row):
        apply_extracts(store, CUSTOMERS, create_extract(spark, CUSTOMERS, row))
    customer_df = store.read("customers").filter("customerid = 1")
    assert to_multiset(customer_df, "town", "feed_date") == to_multiset(
        [(None, date(2025, 12, 5))]
    )
    assert store.read("customers").count() == 4


def test_failed_overwrite_preserves_existing_data(store):
    original_rows = to_multiset(store.read("accounts"))
    failing_df = store.read("accounts").withColumn(
        "status", raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException):
        store.overwrite(failing_df, "accounts")
    assert to_multiset(store.read("accounts")) == original_rows
    store.overwrite(store.read("accounts").limit(1), "accounts")
    assert store.read("accounts").count() == 1


def test_swap_store_rejects_overwrite_of_plain_table(spark, tmp_path):
    df = create_dataframe(spark, ACCOUNTS.schema, {})
    FolderStore(spark, str(tmp_path)).overwrite(df, "accounts")
    with pytest.raises(ValueError, match="plain table"):
        SwapStore(spark, str(tmp_path)).overwrite(df, "accounts")


def assert_silver_equals_a_rebuild(store) -> None:
    rebuilt_df = build_transaction_details(
        *[store.read(table.name) for table in SILVER_INPUTS]
    )
    row_hashes = (
        df.select(xxhash64(*rebuilt_df.columns))
        for df in (store.read(SILVER_TABLE), rebuilt_df)
    )
    assert to_multiset(next(row_hashes)) == to_multiset(next(row_hashes))


def test_refresh_is_idempotent_and_matches_full_rebuild(spark, store):
    build_silver(spark, store, store)
    accounts_df = create_extract(
        spark, ACCOUNTS, {"accountid": 5, "customerid": 1}, {"accountid": 4}
    )
    customers_df = create_extract(
        spark, CUSTOMERS, {"customerid": 3, "town": "New Town"}
    )
    for _ in range(2):
        refresh_silver(store, accounts_df, customers_df)
        assert_silver_equals_a_rebuild(store)
    towns = to_multiset(store.read(SILVER_TABLE), "transactionid", "town")
    assert towns == to_multiset([(1, None), (2, None), (3, "New Town"), (5, None)])


def test_failed_refresh_preserves_table_and_next_refresh_recovers(spark, store):
    class FailingStore(SwapStore):
        def amend(self, df, name, **kwargs):
            failing_df = df.withColumn(
                "town", raise_error("lost the cluster").cast("string")
            )
            super().amend(failing_df if name == SILVER_TABLE else df, name, **kwargs)

    build_silver(spark, store, store)
    late_account_df = create_extract(spark, ACCOUNTS, {"accountid": 5, "customerid": 1})
    with pytest.raises(PySparkException):
        refresh_silver(
            FailingStore(spark, store.root.path),
            late_account_df,
            create_extract(spark, CUSTOMERS),
        )
    assert store.read(SILVER_TABLE).count() == 4

    refresh_silver(
        store, create_extract(spark, ACCOUNTS), create_extract(spark, CUSTOMERS)
    )
    assert to_multiset(store.read(SILVER_TABLE), "transactionid") == to_multiset(
        [(n,) for n in range(1, 6)]
    )


def test_combined_silver_jobs_write_incrementally(spark, sample_dir, deliver, tmp_path):
    sample_store = Dataset(spark, sample_dir).working_copy(
        *[table.name for table in SILVER_INPUTS]
    )
    build_silver(spark, sample_store, sample_store)
    transaction_counts_df = (
        sample_store.read(SILVER_TABLE)
        .groupBy(*JOIN_KEYS[1:])
        .count()
        .filter("count BETWEEN 5 AND 20")
    )
    (account_id, customer_id, _), (other_account_id, *_) = (
        transaction_counts_df.orderBy("accountid").take(2)
    )
    batch_df = create_dataframe(
        spark, TRANSACTIONS.schema, {"transactionid": -1, "accountid": account_id}
    )
    feed = section(TRANSACTIONS, f"-2|{account_id}", f"-3|{other_account_id}")
    feed += section(ACCOUNTS, f"{other_account_id}|{customer_id}")
    customer_update_df = create_extract(
        spark, CUSTOMERS, {"customerid": customer_id, "town": "New Town"}
    )

    with logged_events(spark, tmp_path) as events:
        append_to_silver(batch_df, sample_store, sample_store, "stream-0")
        run_daily(spark, deliver(a=feed), sample_store)
        assert_silver_equals_a_rebuild(sample_store)
        refresh_silver(
            sample_store, create_extract(spark, ACCOUNTS), customer_update_df
        )
        for batch_id in ("stream-0", "stream-1"):
            append_to_silver(batch_df, sample_store, sample_store, batch_id)
    assert_silver_equals_a_rebuild(sample_store)
    assert sample_store.read("transactions").filter("transactionid = -1").count() == 2
    assert (
        sum_task_metric(events, "Output Metrics", "Records Written")
        < sample_store.read(SILVER_TABLE).count() / 100
    )


@pytest.mark.parametrize(
    "order", ["build stream daily refresh", "stream refresh build daily"]
)
def test_silver_jobs_run_in_any_order(spark, store, deliver, order):
    batch_df = create_dataframe(
        spark, TRANSACTIONS.schema, {"transactionid": 6, "accountid": 1}
    )
    feed = deliver(a=section(TRANSACTIONS, "7|2") + section(ACCOUNTS, "5|2", "1|3"))
    customer_update_df = create_extract(
        spark, CUSTOMERS, {"customerid": 3, "town": "New Town"}
    )
    jobs = {
        "build": lambda: build_silver(spark, store.root.path, store.root.path),
        "stream": lambda: append_to_silver(batch_df, store, store, "stream-0"),
        "daily": lambda: run_daily(spark, feed, store.root.path),
        "refresh": lambda: refresh_silver(
            store, create_extract(spark, ACCOUNTS), customer_update_df
        ),
    }
    for name in order.split():
        jobs[name]()
        assert_silver_equals_a_rebuild(store)
    assert store.read(SILVER_TABLE).count() == 7


def test_rejects_mismatched_partition_layout(spark, store, deliver, tmp_path):
    feed = deliver(a="".join(section(table, "1|1") for table in SILVER_INPUTS))
    unpartitioned_store, partitioned_store = (
        FolderStore(spark, f"{tmp_path}/{name}") for name in ("whole", "dated")
    )
    load_typed(spark, feed, unpartitioned_store)
    feed_to_silver(spark, feed, partitioned_store)
    for mismatched_write in (
        lambda: feed_to_silver(spark, feed, unpartitioned_store),
        lambda: unpartitioned_store.overwrite_partition(
            unpartitioned_store.read("accounts"), "accounts", "batch", 1
        ),
        lambda: build_silver(spark, store, partitioned_store),
        lambda: append_to_silver(
            store.read("transactions"), store, partitioned_store, "stream-0"
        ),
    ):
        with pytest.raises(PartitionLayoutError):
            mismatched_write()


def test_purge_recovers_from_failure_and_physically_deletes_rows(
    spark, store, tmp_path
):
    class FailingStore(SwapStore):
        def overwrite(self, df, name, expect=None):
            if name == TRANSACTIONS.name:
                raise ConnectionError("lost the cluster")
            super().overwrite(df, name, expect)

    closed_accounts = [
        {**dict.fromkeys(JOIN_KEYS, n), "closedate": "2025-01-01T00:00:00"}
        for n in (2, 3)
    ]
    refresh_silver(
        store,
        create_extract(spark, ACCOUNTS, *closed_accounts),
        create_extract(spark, CUSTOMERS),
    )
    loans_df = inline_table(spark, [[3]], "customerid bigint")
    cutoff_date = date(2025, 11, 1)
    with pytest.raises(ConnectionError):
        purge_former_customers(
            FailingStore(spark, store.root.path), loans_df, cutoff_date
        )
    assert purge_former_customers(store, loans_df, cutoff_date)[TRANSACTIONS.name] == 1

    assert to_multiset(store.read(SILVER_TABLE), "customerid") == to_multiset(
        [(1,), (3,), (4,)]
    )
    assert_silver_equals_a_rebuild(store)
    rows = (
        row
        for file in list_data_files(tmp_path)
        for row in pq.read_table(file).to_pylist()
    )
    assert not any(row.get(key) == 2 for row in rows for key in JOIN_KEYS)


def test_reprocessing_delivery_overwrites_only_its_partition(spark, deliver, tmp_path):
    full_feed = "".join(section(table, "1|1") for table in SILVER_INPUTS)
    store = FolderStore(spark, str(tmp_path))
    feed_to_silver(
        spark, deliver(**{"2026-01-01": full_feed, "2026-01-02": full_feed}), store
    )
    feed_to_silver(
        spark, deliver(**{"2026-01-02": section(TRANSACTIONS, "2|1")}), store
    )
    silver_df = read_deliveries(store, SILVER_TABLE, SILVER_SCHEMA)
    assert to_multiset(silver_df, "feed_date", "transactionid") == to_multiset(
        [(date(2026, 1, 1), 1)]
    )


def test_id_range_pruning_stays_selective_with_outlier_id(spark, as_if_huge):
    existing_df = spark.range(0, 10**12, 10**9).selectExpr("nullif(id, 0) AS id")
    incoming_df = inline_table(
        spark, [[None], [10**9], [998 * 10**9], [10**12]], "id bigint"
    )
    assert to_multiset(
        prune_by_id_range(existing_df, incoming_df, "id")
    ) == to_multiset([(None,), (10**9,), (998 * 10**9,)])


def test_append_shuffles_full_rows_only_for_duplicate_or_existing_ids(
    spark, store, deliver, tmp_path
):
    # Random descriptions compress poorly, so they dominate the size of any shuffle that includes them.
    descriptions = {n: random.Random(n).randbytes(1000).hex() for n in range(1, 1001)}
    rows = [f"{n}|1|||||||{text}" for n, text in descriptions.items()]
    feed = deliver(a=section(TRANSACTIONS, *rows, "5|2", "6|2", "|2"))
    with logged_events(spark, tmp_path) as events:
        merge_feed(spark, feed, store, appended=[TRANSACTIONS])

    inserted = to_multiset(
        read_last_inserted(store, TRANSACTIONS), "transactionid", "description"
    )
    assert inserted == to_multiset(
        [(n, text) for n, text in descriptions.items() if n > 5]
    )
    shuffle_bytes = sum_task_metric(
        events, "Shuffle Write Metrics", "Shuffle Bytes Written"
    )
    assert shuffle_bytes < sum(map(len, rows)) / 10


@pytest.mark.parametrize(
    ("options", "settings", "codec"),
    [
        ({}, {}, "ZSTD"),
        ({"compression": "gzip"}, {}, "GZIP"),
        ({}, {"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY"),
    ],
)
def test_daily_run_uses_zstd_unless_codec_is_configured(
    spark, deliver, tmp_path, options, settings, codec
):
    feed = deliver(a="".join(section(table, "1|1") for table in SILVER_INPUTS))
    with session_settings(spark, settings):
        run_daily(spark, feed, SwapStore(spark, str(tmp_path), options=options))
    footers = [
        footer
        for footer in map(pq.read_metadata, list_data_files(tmp_path))
        if footer.num_rows
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {codec}


def test_merge_from_archive_writes_fewer_bytes_than_raw_text(spark, tmp_path):
    text = section(TRANSACTIONS, *[f"{n}|1|||||||{'rent ' * 400}" for n in range(500)])
    lines = [
        ("2026-01-01", "a.txt", n, line) for n, line in enumerate(text.splitlines())
    ]
    archive_schema = (
        "feed_date date, file_name string, line_no bigint, line_text string"
    )
    inline_table(spark, lines, archive_schema).write.parquet(
        f"{tmp_path}/feed_lines.parquet"
    )
    create_dataframe(spark, TRANSACTIONS.schema).write.parquet(
        f"{tmp_path}/bank_transactions.parquet"
    )
    with logged_events(spark, tmp_path) as events:
        inserted_df = queries.feed_merge_transactions(spark, str(tmp_path))
    assert to_multiset(inserted_df, "transactionid") == to_multiset(
        [(n,) for n in range(500)]
    )
    assert sum_task_metric(events, "Output Metrics", "Bytes Written") < len(text) / 4
