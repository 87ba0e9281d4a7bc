"""Tests for delivery volumes and previews, using synthetic feeds and hand-written expectations."""

from __future__ import annotations

from datetime import date

from feedlake.audits.deliveries import compute_delivery_volumes
from feedlake.audits.profile import preview_tables
from feedlake.audits.queries import loaded_tables_preview, table_preview
from feedlake.functions.constants import inline_table
from feedlake.schemas import CARDS, LOANS
from feedlake.sources.feeds import read_feed
from tests.helpers import to_multiset, section


def test_delivery_volumes_flag_missing_days_but_not_initial_load(spark, deliver):
    expected_volumes = [
        (1, 500, None, "first"),
        (2, 10, 500, "first"),
        (3, 12, 255, "first"),
        (4, 11, 12, "ok"),
        (5, 0, 11.5, "missing"),
        (6, 4, 11.5, "low"),
        (7, 30, 11, "high"),
        (8, 0, 11.5, "missing"),
    ]
    files = {
        f"2026-01-0{day}": section(CARDS, *["1"] * row_count)
        for day, row_count, *_ in expected_volumes
        if row_count
    }
    volumes_df = compute_delivery_volumes(
        read_feed(spark, deliver(**files)), [CARDS], until=date(2026, 1, 8)
    )
    assert to_multiset(volumes_df) == to_multiset(
        [(date(2026, 1, day), "cards", *rest) for day, *rest in expected_volumes]
    )


def test_preview_renders_complete_rows_as_strings(spark):
    schema = "note string, amount decimal(18,2), time timestamp_ntz"
    df = inline_table(spark, [(None, -0.5, "2025-03-09T02:30:00.25")] * 7, schema)
    expected_values = {"note": None, "amount": "-0.50", "time": "2025-03-09 02:30:00"}
    expected = [
        ("t", row_number, *item, 7)
        for row_number in range(1, 6)
        for item in expected_values.items()
    ]
    assert to_multiset(
        preview_tables(spark, {"t": df, "empty": df.limit(0)})
    ) == to_multiset(expected)


def test_preview_supports_any_stored_table(spark, sample_dir):
    assert table_preview(spark, sample_dir, "loans").columns == LOANS.columns
    preview_columns = to_multiset(
        loaded_tables_preview(spark, sample_dir, "cards"), "table_name", "column_name"
    )
    assert preview_columns == to_multiset(
        [("bank_cards", name) for name in CARDS.columns] * 5
    )
