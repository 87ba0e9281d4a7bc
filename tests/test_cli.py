"""Tests for the command-line interface, using a synthetic feed."""

from __future__ import annotations

import json

import pytest

from feedlake.cli import main
from feedlake.plans.silver import SILVER_TABLE
from feedlake.schemas import SILVER_INPUTS, TRANSACTIONS
from feedlake.sources.bronze import BronzeStore
from feedlake.sources.stores import FolderStore
from tests.helpers import to_multiset, list_data_files, section

INITIAL_FEED = "".join(section(table, "1|1") for table in SILVER_INPUTS)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out or "null")

    return run_cli


def test_initial_load_followed_by_daily_run(spark, run, deliver, tmp_path):
    report = run(
        "load-typed",
        deliver(a=INITIAL_FEED),
        tmp_path / "typed",
        "--on-error",
        "quarantine",
    )
    assert report["rows"] == {"transactions": 1, "accounts": 1, "customers": 1}
    run("silver", tmp_path / "typed", tmp_path / "silver")
    assert spark.read.parquet(str(tmp_path / "silver" / SILVER_TABLE)).count() == 1

    daily_feed = deliver(a=section(TRANSACTIONS, "1|1", "2|1"))
    report = run(
        "daily", daily_feed, tmp_path / "book", "--start-from", tmp_path / "typed"
    )
    assert report == {"lines_read": 6, "rows": {"transactions": 1}, "skipped": []}
    silver_df = FolderStore(spark, str(tmp_path / "book")).read(SILVER_TABLE)
    assert to_multiset(silver_df, "transactionid") == to_multiset([(1,), (2,)])


def test_load_raw_and_ingest_write_to_same_bronze_tables(spark, run, deliver, tmp_path):
    run(
        "load-raw",
        deliver(a=INITIAL_FEED),
        tmp_path / "bronze",
        "--feed-date",
        "2026-01-01",
    )
    run("ingest", deliver(b=INITIAL_FEED), tmp_path / "bronze", tmp_path / "progress")
    accounts_df = BronzeStore(spark, str(tmp_path / "bronze")).read("accounts")
    assert to_multiset(accounts_df, "_file_name") == to_multiset([("a",), ("b",)])


def test_audit_reports_finding_counts(run, deliver, tmp_path):
    truncated_feed = "HDR|CARDS\ncardid\nFTR|RECORDCOUNT|5\n"
    findings = run(
        "audit", deliver(a=INITIAL_FEED, b=truncated_feed, c=truncated_feed), tmp_path
    )
    assert findings == {
        "sections": 2,
        "footers": 2,
        "headers": 2,
        "files": 1,
        "ragged_rows": 3,
    }


def test_builtin_query_writes_result_to_target(spark, run, sample_dir, tmp_path):
    storage_args = ["--format", "json", "--option", "compression=gzip"]
    run("query", "table_preview", sample_dir, "--target", tmp_path, *storage_args)
    assert {file.suffix for file in list_data_files(tmp_path)} == {".gz"}
    assert spark.read.json(str(tmp_path / "table_preview")).count() == 5
