"""Tests that every job handles empty tables, as found in a new installation."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from feedlake.cli import discover_queries
from feedlake.scaling.concurrency import map_concurrently


def test_every_query_runs_on_empty_tables(spark, awkward_dir, tmp_path):
    for table_path in Path(awkward_dir).glob("*.parquet"):
        pq.write_table(pq.read_table(table_path)[:0], tmp_path / table_path.name)

    queries = discover_queries()
    counts = map_concurrently(
        spark, lambda name: queries[name](spark, str(tmp_path)).count(), queries
    )
    nonzero_counts = {
        name: count for name, count in zip(queries, counts, strict=True) if count
    }
    per_column_query_counts = {"column_profile": 36, "raw_append_existing": 78}
    assert nonzero_counts == {**per_column_query_counts, "former_customer_purge": 5}
