"""Tests for reading feed files into numbered lines, regardless of input split boundaries."""

from __future__ import annotations

import gzip
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from feedlake import (
    BronzeStore,
    ingest_feed,
    load_raw,
    load_strict,
    load_typed,
    load_with_quarantine,
)
from feedlake.audits.feeds import classify_lines
from feedlake.functions.constants import inline_table
from feedlake.operators.sections import raw_rows, typed_rows
from feedlake.schemas import ACCOUNTS, CARDS, TRANSACTIONS
from feedlake.session import get_session, session_settings
from feedlake.sources.feeds import export_feed, read_archive, read_feed
from tests.helpers import (
    to_multiset,
    list_data_files,
    get_max_partition_fraction,
    logged_events,
    get_physical_plan,
    section,
    sum_task_metric,
    write_feed,
)

FEED_DATE = date(2026, 1, 2)
ARCHIVE_SCHEMA = "feed_date date, file_name string, line_no bigint, line_text string"
FEED_FILES = {
    "a.txt": "preamble\n"
    + section(CARDS, "1")
    + section(ACCOUNTS, *map(str, range(40))) * 2,
    "b.txt": "HDR|CARDS\n" + "\n" * 70 + "cardid\n" + "é" * 90 + "\n8",
    "c.txt": "9|continues no other file\n",
}


def make_partition_size_conf(max_bytes: int) -> dict[str, str]:
    return {"spark.sql.files.maxPartitionBytes": str(max_bytes)}


def build_expected_archive_rows(files: dict[str, str]) -> list[tuple]:
    return [
        (FEED_DATE, name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.removesuffix("\n").split("\n"), start=1)
    ]


@pytest.mark.parametrize("size", [10, 64, 2**27])
def test_split_size_does_not_affect_line_numbers_or_classification(
    spark, tmp_path, size
):
    expected_df = classify_lines(
        read_archive(
            inline_table(spark, build_expected_archive_rows(FEED_FILES), ARCHIVE_SCHEMA)
        )
    )
    with session_settings(spark, make_partition_size_conf(size)):
        feed = read_feed(spark, write_feed(tmp_path, FEED_FILES), FEED_DATE)
    assert to_multiset(feed.lines()) == to_multiset(
        build_expected_archive_rows(FEED_FILES)
    )
    assert to_multiset(classify_lines(feed)) == to_multiset(expected_df)


def test_feed_splits_are_stable_across_session_conf_changes(spark, tmp_path):
    original_conf = spark.conf.getAll
    with session_settings(spark, make_partition_size_conf(100)):
        feed = read_feed(spark, write_feed(tmp_path, FEED_FILES), FEED_DATE)
    assert spark.conf.getAll == original_conf
    with session_settings(spark, make_partition_size_conf(37)):
        assert to_multiset(feed.lines()) == to_multiset(
            build_expected_archive_rows(FEED_FILES)
        )


def test_reconfigured_session_can_read_feeds(spark, tmp_path):
    reconfigured_session = get_session({"spark.executor.memory": "3g"})
    assert (
        read_feed(reconfigured_session, write_feed(tmp_path, {"a": "x\n"}))
        .lines()
        .count()
        == 1
    )


def test_reads_compressed_files(spark, tmp_path):
    location = write_feed(
        tmp_path, {"a.gz": gzip.compress(FEED_FILES["a.txt"].encode())}
    )
    assert to_multiset(read_feed(spark, location, FEED_DATE).lines()) == to_multiset(
        build_expected_archive_rows({"a.gz": FEED_FILES["a.txt"]})
    )


def test_derives_file_name_and_feed_date_from_path(spark, tmp_path):
    names = [
        "2026-01-03/a+b 100%.txt",
        "2026-01-03/resent-2026-01-01.txt",
        "undated.txt",
    ]
    location = write_feed(tmp_path / "in [box]", dict.fromkeys(names, "x\n"))
    os.utime(
        Path(location, "undated.txt"),
        (0, datetime(2026, 1, 7, 12, tzinfo=UTC).timestamp()),
    )

    dates = [date(2026, 1, 3), date(2026, 1, 1), date(2026, 1, 7)]
    actual = to_multiset(read_feed(spark, location).lines(), "feed_date", "file_name")
    assert actual == to_multiset(list(zip(dates, names, strict=True)))
    single_file_df = read_feed(spark, f"{location}/{names[0]}").lines()
    assert to_multiset(single_file_df) == to_multiset(
        [(dates[0], "a+b 100%.txt", 1, "x")]
    )


@pytest.mark.parametrize("location", ["", "  ", "{folder}", "{folder}/missing"])
def test_rejects_empty_location(spark, tmp_path, location):
    with pytest.raises(ValueError, match="empty"):
        read_feed(spark, location.format(folder=tmp_path))


@pytest.mark.parametrize("name", ["_SUCCESS", "_day.txt", "2026-01-01/.partial"])
def test_rejects_location_without_feed_files(spark, deliver, name):
    with pytest.raises(ValueError, match="empty"):
        read_feed(spark, deliver(**{name: "HDR|T\nid\n1\n"}))


def test_export_preserves_file_names_of_any_length(spark, tmp_path):
    lines = build_expected_archive_rows(
        {"я" * 300 + ".txt": "HDR|T\nid\n1\n", "я" * 301: "2\n", "short": "3\n"}
    )
    export_feed(inline_table(spark, lines, ARCHIVE_SCHEMA), f"{tmp_path}/inbox/export")
    for location in ("inbox", f"inbox/export/feed_date={FEED_DATE}"):
        assert to_multiset(
            read_feed(spark, f"{tmp_path}/{location}").lines()
        ) == to_multiset(lines)
    store = BronzeStore(spark, f"{tmp_path}/bronze")
    ingest_feed(spark, f"{tmp_path}/inbox", store, f"{tmp_path}/progress")
    assert to_multiset(store.read("t")) == to_multiset([(*lines[0][:2], 1)])


def test_archive_export_preserves_bytes_across_part_files(spark, tmp_path, as_if_huge):
    text = "\N{BYTE ORDER MARK}" + "".join(
        f"{n}\r\n\N{BYTE ORDER MARK}\n\n" for n in range(30)
    )
    name = "../_odd ü*~+%.txt"
    export_feed(
        inline_table(
            spark, build_expected_archive_rows({name: text})[::-1], ARCHIVE_SCHEMA
        ),
        f"{tmp_path}/out",
    )
    exported_bytes = b"".join(
        part_file.read_bytes() for part_file in sorted(list_data_files(tmp_path))
    )
    assert exported_bytes == text.encode()

    archive_path = f"{tmp_path}/archive"
    inline_table(
        spark, build_expected_archive_rows({name: text}), ARCHIVE_SCHEMA
    ).write.parquet(archive_path)
    export_feed(spark.read.parquet(archive_path), f"{tmp_path}/pieces")
    part_files = sorted(list_data_files(tmp_path / "pieces"))
    assert len(part_files) > 3
    assert (
        b"".join(part_file.read_bytes() for part_file in part_files) == exported_bytes
    )
    assert to_multiset(read_feed(spark, f"{tmp_path}/pieces").lines()) == to_multiset(
        build_expected_archive_rows({name: text[1:]})
    )


def test_archive_line_numbers_support_full_bigint_range(spark):
    line_numbers = [-(2**63), -(2**63) + 9, -5, 2**63 - 2, 2**63 - 1]
    texts = ["HDR|CARDS", "cardid", "1", "2", "3"]
    lines = [
        (FEED_DATE, "a", line_no, text)
        for line_no, text in zip(line_numbers, texts, strict=True)
    ]
    typed_df = typed_rows(read_archive(inline_table(spark, lines, ARCHIVE_SCHEMA)))
    assert to_multiset(typed_df) == to_multiset(
        [(*line, "cards") for line in lines[2:]]
    )


def test_empty_feed_returns_no_rows(spark):
    feed = read_archive(inline_table(spark, [], ARCHIVE_SCHEMA))
    assert typed_rows(feed).isEmpty()
    assert raw_rows(feed).isEmpty()


def test_section_join_uses_broadcast_without_shuffle(spark, tmp_path):
    feed = read_feed(
        spark, write_feed(tmp_path, {"a": section(TRANSACTIONS, *["1|2"] * 50_000)})
    )
    assert feed.outline.count() < 30
    plan = get_physical_plan(raw_rows(feed))
    assert "BroadcastHashJoin" in plan
    assert "partitioning" not in plan


def test_long_section_avoids_partition_skew_without_broadcast(
    spark, tmp_path, as_if_huge
):
    location = write_feed(tmp_path, {"a": section(TRANSACTIONS, *["1|2"] * 20_000)})
    with session_settings(
        spark, {**make_partition_size_conf(4096), "spark.sql.adaptive.enabled": "false"}
    ):
        typed_df = typed_rows(read_feed(spark, location))
        assert "Broadcast" not in get_physical_plan(typed_df)
        assert typed_df.count() == 20_000
        assert get_max_partition_fraction(typed_df) < 0.45


@pytest.mark.parametrize(
    "load", [load_typed, load_raw, load_strict, load_with_quarantine]
)
def test_load_shuffles_lines_once_without_broadcast(spark, deliver, tmp_path, load):
    valid_text = (
        section(TRANSACTIONS, *["1|2"] * 9000)
        + section(ACCOUNTS, "1")
        + section(CARDS, "1")
    )
    feed = deliver(good=valid_text, bad=section(TRANSACTIONS, "n/a", *["1|2"] * 9000))
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), logged_events(
        spark, tmp_path
    ) as events:
        report = load(spark, feed, str(tmp_path / "tables"))
    shuffle_records = sum_task_metric(
        events, "Shuffle Write Metrics", "Shuffle Records Written"
    )
    assert 1 <= shuffle_records / report.lines_read < 1.1


def test_join_fanout_is_bounded_for_double_spaced_file_in_large_feed(spark, deliver):
    double_spaced_text = "HDR|CARDS\ncardid\n" + "1\n\n" * 1000
    feed = read_feed(
        spark,
        deliver(
            large=section(TRANSACTIONS, *["1"] * 600_000), spaced=double_spaced_text
        ),
    )
    ranges_df = feed.outline.selectExpr(
        "*", "line_no - shift AS low", "last_line - shift AS high"
    )
    lines_df, bins_df, join_keys = feed._in_cells(ranges_df)
    assert lines_df.join(bins_df, join_keys).filter(
        "file_name = 'spaced'"
    ).count() < 2 * double_spaced_text.count("\n")
    counts_df = typed_rows(feed).groupBy("table_name").count()
    assert to_multiset(counts_df) == to_multiset(
        [("transactions", 600_000), ("cards", 1000)]
    )
