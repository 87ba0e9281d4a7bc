"""Test that streaming output matches batch output despite restarts and out-of-order input."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlake.audits.loads import count_rows_per_file
from feedlake.plans import sql as plans_sql
from feedlake.plans.raw_load import SOURCE_COLUMNS
from feedlake.plans.silver import SILVER_TABLE
from feedlake.schemas import ACCOUNTS, EXTRACT_ORDER, TRANSACTIONS
from feedlake.session import session_settings
from feedlake.sources.bronze import BronzeStore
from feedlake.sources.dataset import BATCH_BYTES_SETTING, Dataset
from feedlake.sources.feeds import export_feed
from feedlake.sources.stores import FolderStore, SwapStore
from feedlake.streaming import jobs, sql
from feedlake.streaming.sinks import LiveTable
from tests.compare import assert_matches_sql
from tests.helpers import (
    LARGE_SCALE_CONF,
    to_multiset,
    list_data_files,
    create_dataframe,
    write_feed,
)


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed_in_parts(spark, awkward_dir, tmp_path):
    """Return a runner that streams a table in three batches, with a crash after the second."""

    def run_job(table: str, job) -> None:
        source = f"{awkward_dir}/{table}.parquet"
        rows = pq.read_table(source)
        input_dir = tmp_path / "inbox"
        checkpoint = f"{tmp_path}/progress"
        batch_size = len(rows) // 3
        input_dir.mkdir()
        reader = spark.readStream.schema(spark.read.parquet(source).schema)
        stream_df = reader.option("maxFilesPerTrigger", 1).parquet(str(input_dir))

        pq.write_table(rows[2 * batch_size :], input_dir / "newest.parquet")
        pq.write_table(rows[batch_size : 2 * batch_size], input_dir / "older.parquet")
        job(stream_df, checkpoint)
        delete_last_commit(checkpoint)
        pq.write_table(rows[:batch_size], input_dir / "oldest.parquet")
        job(stream_df, checkpoint)

    return run_job


@pytest.fixture
def check(awkward_dir, tmp_path):
    def assert_matches(df, expected_sql: str) -> None:
        assert_matches_sql(df.toArrow(), expected_sql, awkward_dir, tmp_path)

    return assert_matches


@pytest.fixture
def store(spark, tmp_path):
    return SwapStore(spark, str(tmp_path / "tables"))


def test_appends_each_transaction_to_silver_exactly_once(
    spark, feed_in_parts, check, awkward_dir, tmp_path
):
    bank_store = Dataset(spark, awkward_dir).bank
    target = FolderStore(spark, str(tmp_path / "tables"))
    feed_in_parts(
        "bank_transactions",
        lambda df, checkpoint: jobs.stream_to_silver(
            df, bank_store, target, checkpoint
        ),
    )
    check(target.read(SILVER_TABLE), plans_sql.TRANSACTION_DETAILS)


def test_late_extract_rows_never_replace_newer_ones(
    spark, feed_in_parts, check, awkward_dir
):
    bank_store = Dataset(spark, awkward_dir).working_copy(ACCOUNTS.name)
    feed_in_parts(
        "account_updates",
        lambda df, checkpoint: jobs.upsert_extracts(
            df, bank_store, ACCOUNTS, checkpoint
        ),
    )
    check(
        bank_store.read(ACCOUNTS.name).select(*ACCOUNTS.columns, *EXTRACT_ORDER),
        sql.CURRENT_ACCOUNTS,
    )


def test_drops_late_arriving_duplicates(feed_in_parts, check, store):
    feed_in_parts(
        "bank_transactions",
        lambda df, checkpoint: jobs.append_distinct(
            df, store, TRANSACTIONS, checkpoint
        ),
    )
    check(store.read(TRANSACTIONS.name), sql.DISTINCT_TRANSACTIONS)


def test_hourly_totals_do_not_double_count(feed_in_parts, check, store):
    feed_in_parts(
        "bank_transactions",
        lambda df, checkpoint: jobs.update_channel_totals(df, store, checkpoint),
    )
    check(store.read("channel_totals"), sql.CHANNEL_TOTALS)


def test_balances_use_event_time_not_arrival_order(feed_in_parts, check, store):
    feed_in_parts(
        "bank_transactions",
        lambda df, checkpoint: jobs.track_balances(df, store, checkpoint),
    )
    check(store.read("account_balances"), sql.ACCOUNT_BALANCES)


def test_ingests_each_file_exactly_once(spark, tmp_path):
    store = BronzeStore(spark, f"{tmp_path}/bronze")
    checkpoint = f"{tmp_path}/progress"
    input_dir = write_feed(tmp_path / "in box", {"a 50%+[1].txt": "HDR|T\nid\n1\n"})
    jobs.ingest_feed(spark, input_dir, store, checkpoint)
    delete_last_commit(checkpoint)
    write_feed(
        Path(input_dir),
        {"again.txt": "HDR|T\nid\n1\n", "new/b.txt": "2\nHDR|U\nid\n3\n"},
    )
    jobs.ingest_feed(spark, input_dir, store, checkpoint, files_per_batch=1)

    counts_df = count_rows_per_file(
        spark, store.read_all(store.tables()), SOURCE_COLUMNS
    )
    expected = [("t", "a 50%+[1].txt", 1), ("t", "again.txt", 1), ("u", "new/b.txt", 1)]
    assert to_multiset(
        counts_df, "table_name", "file_name", "row_count"
    ) == to_multiset(expected)


def test_multipart_file_is_not_split_across_batches(spark, tmp_path):
    archive_df = spark.range(40).selectExpr(
        "DATE '2026-01-01' AS feed_date",
        "'a*.txt' AS file_name",
        "id AS line_no",
        "if(id = 0, 'HDR|T', string(id)) AS line_text",
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        export_feed(archive_df, f"{tmp_path}/inbox")
    assert len(list_data_files(tmp_path / "inbox")) > 2

    store = BronzeStore(spark, f"{tmp_path}/bronze")
    jobs.ingest_feed(
        spark, f"{tmp_path}/inbox", store, f"{tmp_path}/progress", files_per_batch=2
    )
    assert to_multiset(store.read("t"), "1") == to_multiset(
        [(number,) for number in range(2, 40)]
    )


def test_small_changes_are_visible_without_rewriting_the_table(spark, store, tmp_path):
    store.overwrite(spark.range(50_000), "ids")
    table = LiveTable(
        store,
        "ids",
        ["id"],
        lambda existing_df, new_df: existing_df.union(new_df).distinct(),
    )
    original_files = store.read("ids").inputFiles()
    table.apply(spark.range(-1, 1, numPartitions=1))
    assert set(original_files) < set(store.read("ids").inputFiles())
    assert store.read("ids").count() == table.read().count() == 50_001

    table.apply(spark.range(50_000, 70_000))
    assert store.read("ids").count() == table.read().count() == 70_001


def test_silver_join_includes_account_just_upserted_into_large_table(
    spark, sample_dir, tmp_path
):
    bank_store = Dataset(spark, sample_dir).working_copy("accounts", "customers")
    new_account = {"accountid": -1}
    extract_df = create_dataframe(
        spark, ACCOUNTS.schema, {**new_account, "customerid": 1}
    )
    jobs.get_upsert_table(bank_store, ACCOUNTS).apply(
        extract_df.selectExpr("*", "DATE '2026-01-01' AS feed_date", "1L AS update_no")
    )
    create_dataframe(spark, TRANSACTIONS.schema, new_account).write.parquet(
        f"{tmp_path}/inbox"
    )
    stream_df = spark.readStream.schema(TRANSACTIONS.schema).parquet(
        f"{tmp_path}/inbox"
    )
    target = FolderStore(spark, f"{tmp_path}/silver")
    jobs.stream_to_silver(stream_df, bank_store, target, f"{tmp_path}/progress")
    assert set(to_multiset(target.read(SILVER_TABLE), "accountid", "customerid")) == {
        (-1, 1)
    }


def test_backlog_runs_in_multiple_batches_with_rocksdb_state_store(
    spark, awkward_dir, check, store, tmp_path
):
    name = "bank_transactions"
    checkpoint = tmp_path / "progress"
    repartitioned_df = Dataset(spark, awkward_dir).read(name).repartition(3)
    repartitioned_df.write.parquet(f"{tmp_path}/{name}.parquet")
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        backlog_df = Dataset(spark, str(tmp_path)).stream(name, TRANSACTIONS.schema)
    jobs.track_balances(backlog_df, store, str(checkpoint))
    assert "RocksDB" in (checkpoint / "offsets" / "2").read_text()
    check(store.read("account_balances"), sql.ACCOUNT_BALANCES)
