"""Helpers for comparing Spark results with DuckDB reference SQL on the same dataset."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def connect_duckdb(
    data_dir: str | Path, result: pa.Table | None = None, tmp_dir: Path | None = None
):
    """Connect to DuckDB with a view per table in ``data_dir`` and any ``result`` as ``actual``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    if result is not None:
        result_path = tmp_dir / "actual.parquet"
        pq.write_table(result, result_path)
        connection.execute(f"CREATE TABLE actual AS SELECT * FROM '{result_path}'")
    return connection


def assert_matches_sql(
    result: pa.Table, sql: str, data_dir: str | Path, tmp_dir: Path
) -> None:
    """Assert that column names, order and types match, and that the rows are equal as multisets."""
    connection = connect_duckdb(data_dir, result, tmp_dir)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    actual, expected = (
        [column[:2] for column in connection.sql(f"DESCRIBE {table}").fetchall()]
        for table in ("actual", "expected")
    )
    assert actual == expected, f"columns differ: {actual} and {expected}"

    columns = ", ".join(
        f'"{name}"::DECIMAL(38, 10)' if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in actual
    )
    unexpected, missing = (
        connection.sql(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} ORDER BY ALL"
        ).fetchall()
        for left, right in (("actual", "expected"), ("expected", "actual"))
    )
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus rows {unexpected[:3]}, {len(missing)} missing rows {missing[:3]}"
