"""Tests for table stores: failed overwrites, incremental changes and connector errors."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from feedlake.files import Folder
from feedlake.functions.constants import inline_table
from feedlake.sources.stores import (
    ConnectorStore,
    FolderStore,
    RowCountError,
    SwapStore,
)
from tests.helpers import to_multiset


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    store.overwrite(spark.range(3), "ids")
    with pytest.raises(PySparkException):
        store.overwrite(
            spark.range(5).selectExpr("bigint(raise_error('lost')) AS id"), "ids"
        )
    with pytest.raises(RowCountError):
        store.overwrite(spark.range(5), "ids", expect=4)
    assert spark.read.parquet(f"{tmp_path}/ids").count() == 3


@pytest.mark.parametrize(("renames", "rows"), [(1, 3), (2, 5)])
def test_crash_between_renames_leaves_complete_table(
    spark, tmp_path, monkeypatch, renames, rows
):
    store = FolderStore(spark, str(tmp_path))
    allowed_renames = [Folder.rename] * renames
    store.overwrite(spark.range(3), "ids")
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Folder, "rename", lambda *args: allowed_renames.pop()(*args))
        store.overwrite(spark.range(5), "ids")
    assert store.read("ids").count() == rows
    store.overwrite(spark.range(7), "ids")
    assert spark.read.parquet(f"{tmp_path}/ids").count() == 7


@pytest.mark.parametrize("kind", [FolderStore, SwapStore])
def test_merging_and_compacting_changes_preserves_rows(spark, tmp_path, kind):
    store = kind(spark, str(tmp_path))
    expected = dict.fromkeys(range(4), 0)
    store.overwrite(spark.range(100_000).selectExpr("id", "0 AS version"), "t")
    for version in range(1, 11):
        upserted_id = (None, 0, 1, 2, -1)[version % 5]
        deleted_id = version % 3
        updates_df = inline_table(
            spark, [(upserted_id, version)], "id bigint, version int"
        )
        keys_df = inline_table(spark, [[upserted_id], [deleted_id]], "id bigint")
        store.amend(updates_df, "t", replacing=keys_df, label=f"writer-{version}")
        expected.pop(deleted_id, None)
        expected[upserted_id] = version
    store.append(inline_table(spark, [(deleted_id, 99)], updates_df.schema), "t")
    expected[deleted_id] = 99

    assert to_multiset(store.read("t").filter("id IS NULL OR id < 4")) == to_multiset(
        list(expected.items())
    )
    store.compact("t")
    store.amend(updates_df, "t", label="writer-10")
    assert to_multiset(store.read("t").filter("id IS NULL OR id < 4")) == to_multiset(
        list(expected.items())
    )
    assert not any("_changes" in file for file in store.read("t").inputFiles())


def test_append_only_changes_are_idempotent_and_visible_to_external_readers(
    spark, tmp_path
):
    store = FolderStore(spark, str(tmp_path), format="orc")
    store.overwrite(spark.range(100_000).selectExpr("xxhash64(id) AS id"), "ids")
    for label in ("stream-0", "stream-0", "stream-1"):
        store.amend(spark.range(1), "ids", label=label)
    assert (
        spark.read.orc(f"{tmp_path}/ids").count()
        == store.read("ids").count()
        == 100_002
    )


def test_connector_error_is_not_treated_as_missing_table(spark, tmp_path):
    # Simulate a connector failure with a corrupt file.
    (tmp_path / "broken").write_text("not a table")
    connector = ConnectorStore(spark, f"{tmp_path}/{{}}", table_option="path")
    assert not connector.exists("missing")
    with pytest.raises((PySparkException, Py4JJavaError)):
        connector.exists("broken")
