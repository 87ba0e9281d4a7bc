"""Tests for raw loads into bronze tables, using synthetic feeds."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from feedlake.audits.loads import profile_bronze_columns
from feedlake.functions.constants import inline_table
from feedlake.plans.raw_load import (
    SOURCE_COLUMNS,
    SchemaChangeError,
    append_daily,
    load_raw,
)
from feedlake.sources.bronze import BronzeStore
from feedlake.sources.stores import CatalogStore, FolderStore
from tests.helpers import to_multiset


@pytest.fixture
def store(spark, tmp_path):
    return BronzeStore(spark, str(tmp_path / "bronze"))


def values(store, name="t"):
    return to_multiset(store.read(name).drop(*SOURCE_COLUMNS))


def test_infers_types_and_adds_source_columns(spark, store, deliver):
    text = "HDR|T\nb|i|d|day|time|code\nTrue|1|1.5|2025-01-31|2025-01-31 10:00:00|007\n|||||\n"
    report = load_raw(spark, deliver(**{"2026-01-02": text + "HDR|EMPTY\na\n"}), store)
    assert report.rows == {"t": 2}
    assert store.tables() == ["t"]
    assert values(store) == to_multiset(
        [
            (
                True,
                1,
                Decimal("1.5"),
                date(2025, 1, 31),
                datetime(2025, 1, 31, 10),
                "007",
            ),
            (None, None, None, None, None, ""),
        ]
    )
    assert to_multiset(store.read("t"), *SOURCE_COLUMNS) == to_multiset(
        [(date(2026, 1, 2), "2026-01-02")] * 2
    )


def test_reload_is_idempotent_only_with_same_load_id(spark, store, deliver):
    feed = deliver(a="HDR|T\nid\n1\n")
    for load_id in ("monday", "monday", None):
        load_raw(spark, feed, store, load_id=load_id)
    assert values(store) == to_multiset([(1,), (1,)])


def test_schema_evolution_preserves_existing_values(spark, store, deliver):
    daily_files = {
        "2026-01-01": "HDR|T\nid|rate|day\n100|0.000000001|2025-01-31\n",
        "2026-01-02": "HDR|T\nday|id|new\n2025-02-01 10:00:00|-2.50|x\n",
        "2026-01-03": "HDR|T\nid|rate|day\nn/a|high|\n",
    }
    log_df = append_daily(spark, deliver(**daily_files), store)
    assert to_multiset(log_df, "rows_stored", "created") == to_multiset(
        [(1, True), (2, False), (3, False)]
    )
    assert values(store) == to_multiset(
        [
            ("100", "0.000000001", datetime(2025, 1, 31), None),
            ("-2.5", None, datetime(2025, 2, 1, 10), "x"),
            ("n/a", "high", None, None),
        ]
    )


@pytest.mark.parametrize("table", ["007", "_x"])
def test_supports_arbitrary_column_names(spark, store, deliver, table):
    names = [
        "id",
        "ID",
        "",
        "a.b",
        "`c` d,'e'",
        "_feed_date",
        "fields",
        "*",
        "${user.name}",
    ]
    row = "|".join(map(str, range(len(names))))
    load_raw(
        spark, deliver(a=f"HDR|{table}\n{'|'.join(names)}\n{row}\nHDR|U\na\n1\n"), store
    )
    assert values(store, table) == to_multiset([tuple(range(len(names)))])
    profile_df = profile_bronze_columns(spark, store.read_all([table]))
    assert to_multiset(profile_df, "column_name", "data_type") == to_multiset(
        [(name, "bigint") for name in names]
    )


def test_fixed_schema_store_rejects_schema_change_before_writing(spark, deliver):
    spark.sql("CREATE NAMESPACE bronze")
    store = CatalogStore(spark, "bronze")
    load_raw(spark, deliver(a="HDR|T\nid|note\n1|a\n"), store)
    load_raw(spark, deliver(a="HDR|T\nid\n2\n"), store)
    with pytest.raises(SchemaChangeError, match="'id'"):
        load_raw(spark, deliver(a="HDR|U\nid\n1\nHDR|T\nid\nn/a\n"), store)
    assert values(store) == to_multiset([(1, "a"), (2, None)])
    assert not store.exists("u")


def test_append_to_existing_table_matches_columns_by_name_and_preserves_schema(
    spark, deliver, tmp_path
):
    schema = "id int, name string, town string, share double"
    store = FolderStore(spark, tmp_path)
    inline_table(spark, [(1, "Old", "Here", 0.5)], schema).write.parquet(
        f"{tmp_path}/t"
    )
    load_raw(spark, deliver(a="HDR|T\nTown|ID|name|share\nThere|2| |0.25\n"), store)
    mixed_feed = deliver(a="HDR|T\nid|age\n3|\nx|\n4|40\n")
    with pytest.raises(SchemaChangeError):
        load_raw(spark, mixed_feed, store)
    report = load_raw(spark, mixed_feed, store, quarantine="aside")

    assert (report.rows, report.quarantined) == ({"t": 1}, {"t": 2})
    expected = [
        (1, "Old", "Here", 0.5),
        (2, None, "There", 0.25),
        (3, None, None, None),
    ]
    assert to_multiset(store.read("t")) == to_multiset(expected)
    reasons = [("x|", "id: 'x' is not a int"), ("4|40", "age: no such column")]
    assert to_multiset(store.read("aside"), "line_text", "reason") == to_multiset(
        reasons
    )


def test_headerless_sections_keep_column_count_bounded_without_data_loss(
    spark, store, deliver
):
    headerless = "".join(f"HDR|T\nid {n}|note {n}\n{n}|text\n" for n in range(1000))
    load_raw(spark, deliver(a="HDR|T\nid|note\n" + "1|a\n" * 5000 + headerless), store)
    assert len(store.read("t").columns) < 30
    column_types = (("id", "bigint"), ("note", "string"))
    expected = [(name, 5000, dtype) for name, dtype in column_types]
    expected += [
        (f"{name} {n}", 1, dtype) for name, dtype in column_types for n in range(1000)
    ]
    profile_df = profile_bronze_columns(spark, store.read_all(["t"]))
    assert to_multiset(
        profile_df, "column_name", "value_count", "data_type"
    ) == to_multiset(expected)
    last_row = store.read("t").filter("_other_values['id 999'] IS NOT NULL").first()
    assert last_row["_other_values"] == {"id 999": "999", "note 999": "text"}
