"""SparkSession creation and configuration for the CLI and local use."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A load generates code for ten tables, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster the application was submitted to."""
    builder = SparkSession.builder.appName("feedlake")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int = 4, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )


def parquet_compression_options(spark: SparkSession) -> dict[str, str]:
    """Return write options for Zstandard (smaller output than Snappy) unless a codec is set."""
    configured_codec = spark.conf.get("spark.sql.parquet.compression.codec", None)
    return {} if configured_codec else {"compression": "zstd"}


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_defaults(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply only the settings that are not already set. See :func:`session_settings`."""
    defaults = {
        name: value
        for name, value in values.items()
        if spark.conf.get(name, None) is None
    }
    return session_settings(spark, defaults)
