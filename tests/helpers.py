"""Helpers for building test data and inspecting Spark execution."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from feedlake.functions.constants import inline_table
from feedlake.scaling.sizes import BLOCK_ROWS_SETTING
from feedlake.schemas import TableSpec

#: Settings that force small test inputs through the code paths used for billions of rows.
LARGE_SCALE_CONF = {
    BLOCK_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Capture Spark's event log for the block. The yielded list is populated on exit."""
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "events").read_bytes().splitlines()))


def sum_task_metric(events: list[dict], group: str, metric: str) -> int:
    """Sum a metric across all logged tasks."""
    return sum(
        event["Task Metrics"][group][metric]
        for event in events
        if "Task Metrics" in event
    )


def write_feed(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write feed files at their relative paths under ``folder`` and return the folder's path."""
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def section(table: TableSpec, *rows: str) -> str:
    """Build a well-formed feed section for the given table."""
    lines = [
        f"HDR|{table.section}",
        "|".join(table.columns),
        *rows,
        f"FTR|RECORDCOUNT|{len(rows)}",
    ]
    return "\n".join(lines) + "\n\n"


def create_dataframe(
    spark: SparkSession, schema: StructType, *rows: Mapping[str, object]
) -> DataFrame:
    """Create a DataFrame with the given schema, filling omitted columns with null."""
    return inline_table(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def to_multiset(rows: DataFrame | list[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return Counter(map(tuple, rows))


def list_data_files(folder: Path) -> set[Path]:
    """List a table's data files. Every write produces new file names."""
    return set(folder.rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
