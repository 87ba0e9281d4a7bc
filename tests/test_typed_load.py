"""Tests for typed loads, using synthetic feeds with both valid and invalid values."""

from __future__ import annotations

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from feedlake.audits.feeds import reconcile_footer_counts
from feedlake.functions.constants import inline_table
from feedlake.plans.checked_load import (
    QUARANTINE,
    REFUSED_FILES,
    load_strict,
    load_with_quarantine,
)
from feedlake.plans.export import export_tables
from feedlake.plans.staging import LoadReport
from feedlake.plans.typed_load import (
    InvalidValueError,
    load_resumable,
    load_section,
    load_typed,
    reload_daily,
)
from feedlake.schemas import ID, MONEY, TEXT, TIME, declare
from feedlake.sources.feeds import read_feed
from feedlake.sources.outline import FeedChangedError
from feedlake.sources.stores import (
    CatalogStore,
    ConnectorStore,
    FolderStore,
    RowCountError,
)
from tests.helpers import to_multiset, list_data_files, section, write_feed

LEFT = declare("LEFT", id=ID, note=TEXT)
RIGHT = declare("RIGHT", id=ID, other=ID)
TABLES = [LEFT, RIGHT]
TWO_TABLE_FEED = section(LEFT, "1|a", "2|b") + section(RIGHT, "7|8")


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "tables"))


def test_rerun_is_idempotent_and_empty_section_preserves_table(spark, store, deliver):
    for _ in range(2):
        report = load_typed(spark, deliver(a=TWO_TABLE_FEED), store, TABLES)
        assert report == LoadReport(lines_read=11, rows={"left": 2, "right": 1})
        assert to_multiset(store.read("left")) == to_multiset([(1, "a"), (2, "b")])

    load_typed(spark, deliver(a=section(LEFT, "3|c") + section(RIGHT)), store, TABLES)
    assert to_multiset(store.read("left")) == to_multiset([(3, "c")])
    assert to_multiset(store.read("right")) == to_multiset([(7, 8)])


def test_loads_only_requested_section(spark, store, deliver):
    load_section(
        spark, deliver(**{"2026-01-02.txt": TWO_TABLE_FEED}), store, "RIGHT", TABLES
    )
    assert to_multiset(store.read("right")) == to_multiset(
        [(date(2026, 1, 2), "2026-01-02.txt", 7, 8)]
    )
    assert not store.exists("left")
    with pytest.raises(ValueError, match="not declared"):
        load_section(spark, deliver(a=TWO_TABLE_FEED), store, "right", TABLES)


def test_fail_mode_writes_nothing_on_invalid_value(spark, store, deliver):
    feed = deliver(a=section(LEFT, "1|a") + section(RIGHT, "7|n/a"))
    with pytest.raises(
        InvalidValueError, match=r"'n/a' in line 8 of a .* right\.other"
    ):
        load_typed(spark, feed, store, TABLES, on_error="fail")
    assert not store.exists("left")


def test_strict_load_rejects_entire_file_on_invalid_value(spark, store, deliver):
    invalid_text = section(LEFT, "3|c") + section(RIGHT, "1.5|8")
    report = load_strict(
        spark, deliver(good=section(LEFT, "1|a"), bad=invalid_text), store, TABLES
    )
    assert report.rows == {"left": 1}
    assert to_multiset(store.read("left")) == to_multiset([(1, "a")])
    assert not store.exists("right")
    assert to_multiset(
        store.read(REFUSED_FILES), "file_name", "bad_values"
    ) == to_multiset([("bad", 1)])


def test_quarantines_invalid_row_once_and_loads_valid_rows(spark, store, deliver):
    feed = deliver(a=section(RIGHT, "1|2", "x|y", "1|2", " |", "3|4|n/a"))
    report = load_with_quarantine(spark, feed, store, TABLES)
    assert (report.rows, report.quarantined) == ({"right": 4}, {"right": 1})
    assert to_multiset(store.read("right")) == to_multiset(
        [(1, 2), (1, 2), (None, None), (3, 4)]
    )
    reason = "id: 'x' is not a bigint; other: 'y' is not a bigint"
    quarantined = to_multiset(
        store.read(QUARANTINE), "file_name", "line_no", "line_text", "reason"
    )
    assert quarantined == to_multiset([("a", 4, "x|y", reason)])


def test_resume_overwrites_partial_table_and_skips_completed_tables(
    spark, store, deliver, tmp_path
):
    class FailingStore(FolderStore):
        def overwrite(self, df, name, expect=None):
            super().overwrite(df.limit(1), name)
            if name == "left":
                raise ConnectionError("lost the cluster")

    feed = deliver(a=TWO_TABLE_FEED)
    progress_dir = str(tmp_path / "progress")
    with pytest.raises(ConnectionError):
        load_resumable(
            spark, feed, FailingStore(spark, store.root.path), progress_dir, TABLES
        )
    completed_files = list_data_files(tmp_path / "tables" / "right")

    assert load_resumable(spark, feed, store, progress_dir, TABLES).rows == {"left": 2}
    assert to_multiset(store.read("left"), "id") == to_multiset([(1,), (2,)])
    assert list_data_files(tmp_path / "tables" / "right") == completed_files
    assert load_resumable(spark, feed, store, progress_dir, TABLES).rows == {}


def test_resume_rejects_different_feed_or_target(spark, store, deliver, tmp_path):
    feed = deliver(a=TWO_TABLE_FEED)
    progress_dir = str(tmp_path / "progress")
    load_resumable(spark, feed, store, progress_dir, TABLES)
    for feed_and_target in (
        (deliver(a=TWO_TABLE_FEED), store),
        (feed, str(tmp_path / "elsewhere")),
    ):
        with pytest.raises(ValueError, match="holds the progress of"):
            load_resumable(spark, *feed_and_target, progress_dir, TABLES)


def test_load_fails_when_file_changes_between_scans(spark, store, deliver):
    file = Path(deliver(a=section(LEFT, "1|a", "2|b")), "a")
    feed = read_feed(spark, str(file))
    original_stat = file.stat()
    file.write_text(file.read_text().replace("\n", " ", 3))
    with pytest.raises(FeedChangedError):
        load_typed(spark, feed, store, TABLES)

    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    with pytest.raises(RowCountError):
        load_typed(spark, feed, store, TABLES)
    assert not store.exists("left")


def test_hidden_files_are_reported_as_skipped(spark, store, deliver):
    names = ("a", "_day.txt", "sub/.partial", "_SUCCESS")
    report = load_typed(
        spark, deliver(**dict.fromkeys(names, section(LEFT, "1"))), store, TABLES
    )
    assert (report.rows, report.skipped) == ({"left": 1}, ("_day.txt", "sub/.partial"))


def test_export_round_trips_with_correct_footer_counts(spark, store, tmp_path):
    valid_rows = [(1, "a|b"), (None, None), (2, '12" pan'), *[(3, "copy")] * 30]
    invalid_rows = [(4, "two\nlines"), (5, '"quoted'), (6, 'a|"b')]
    store.overwrite(inline_table(spark, valid_rows + invalid_rows, LEFT.schema), "left")
    store.overwrite(inline_table(spark, [(7, 8)], RIGHT.schema), "right")
    feed, quarantine_dir, reload_dir = (
        str(tmp_path / name) for name in ("feed", "aside", "again")
    )
    for rows_per_file in (5, 20):
        report = export_tables(
            spark, store, feed, quarantine_dir, TABLES, rows_per_file
        )
    assert (
        load_typed(spark, feed, reload_dir, TABLES).rows
        == report.rows
        == {"left": 33, "right": 1}
    )
    assert to_multiset(spark.read.parquet(f"{reload_dir}/left")) == to_multiset(
        valid_rows
    )
    assert spark.read.parquet(quarantine_dir).count() == report.set_aside["left"] == 3
    assert to_multiset(
        reconcile_footer_counts(read_feed(spark, feed)), "outcome"
    ) == to_multiset([("ok",)] * 3)


def test_deliveries_are_reloaded_in_date_order(spark, store, deliver):
    feed = deliver(**{"2026-01-10": section(LEFT, "3|c"), "2026-01-09": TWO_TABLE_FEED})
    log_df = reload_daily(spark, feed, store, TABLES).filter("feed_date = '2026-01-10'")
    assert to_multiset(log_df, "table_name", "outcome") == to_multiset(
        [("left", "replaced"), ("right", "kept")]
    )
    assert to_multiset(store.read("left")) == to_multiset([(3, "c")])
    assert to_multiset(store.read("right")) == to_multiset([(7, 8)])


def test_loads_into_catalog_with_custom_format(spark, deliver):
    spark.sql("CREATE NAMESPACE typed")
    catalog = CatalogStore(spark, "typed", format="orc", naming="t_{}")
    load_typed(spark, deliver(a=TWO_TABLE_FEED), catalog, TABLES)
    assert to_multiset(spark.table("typed.t_right")) == to_multiset([(7, 8)])


def test_connector_store_resolves_tables_through_option(spark, deliver, tmp_path):
    connector = ConnectorStore(
        spark, f"{tmp_path}/typed.{{}}", table_option="path", format="orc"
    )
    load_typed(spark, deliver(a=section(RIGHT, "7|8")), connector, TABLES)
    connector.append(connector.read("right"), "right")
    assert (connector.exists("left"), connector.exists("right")) == (False, True)
    assert to_multiset(spark.read.orc(f"{tmp_path}/typed.right")) == to_multiset(
        [(7, 8)] * 2
    )


def test_load_cleans_up_scratch_dir(spark, store, deliver, scratch_contents):
    before = scratch_contents()
    load_typed(spark, deliver(a=TWO_TABLE_FEED), store, TABLES)
    assert scratch_contents() == before


VALUES = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none()
    | st.text(st.characters(codec="utf-8", exclude_characters='"\n')).filter(str.strip),
    st.none() | st.decimals("-9999999999999999.99", "9999999999999999.99", places=2),
    st.none() | st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
)


@given(rows=st.lists(VALUES, min_size=30, max_size=60))
@examples(max_examples=4, deadline=None, derandomize=True, database=None)
def test_arbitrary_rows_round_trip_through_feed(spark, tmp_path_factory, rows):
    table = declare("ANY", id=ID, note=TEXT, amount=MONEY, time=TIME)
    lines = [
        "|".join("" if value is None else f'"{value}"' for value in row) for row in rows
    ]
    base_dir = tmp_path_factory.mktemp("trip")
    feed = write_feed(base_dir / "in", {"a": section(table, *lines)})
    load_typed(spark, feed, str(base_dir), [table])
    loaded_rows = spark.read.parquet(str(base_dir / "any")).toArrow().to_pylist()
    assert to_multiset([tuple(row.values()) for row in loaded_rows]) == to_multiset(
        rows
    )
