"""The input dataset for the built-in queries."""

from __future__ import annotations

from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlake.files import Folder, escape_glob
from feedlake.scaling.concurrency import map_concurrently
from feedlake.scaling.scratch import ScratchDir
from feedlake.sources.feeds import export_feed, read_archive
from feedlake.sources.outline import Feed
from feedlake.sources.stores import FolderStore, SwapStore, seed_tables

STORED_PREFIX = "bank_"
BATCH_BYTES_SETTING = "spark.feedlake.batchBytes"

_DEFAULT_BATCH_BYTES = 2**37


class Dataset:
    """A read-only directory of Parquet tables.

    ``bank_<table>.parquet``
        the stored typed tables
    ``account_updates.parquet``, ``customer_updates.parquet``
        typed rows from the daily extracts, with ``update_no`` and ``feed_date``
    ``feed_lines.parquet``
        the archive of received feed files, one row per line

    Queries write to scratch space, never to this directory. When used as a context manager,
    the dataset deletes any restored feed files on exit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.bank = FolderStore(spark, folder, naming=STORED_PREFIX + "{}.parquet")
        self._restored = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._restored.close()

    def stored(self, *names: str) -> list[DataFrame]:
        """Read stored typed tables by name, such as ``"accounts"``."""
        return map_concurrently(self.spark, self.table, names)

    def table(self, name: str) -> DataFrame:
        """Read one stored typed table."""
        return self.bank.read(name)

    def account_updates(self) -> DataFrame:
        return self.read("account_updates")

    def customer_updates(self) -> DataFrame:
        return self.read("customer_updates")

    def archive(self) -> DataFrame:
        """Read the raw feed archive table."""
        return self.read("feed_lines")

    def feed(self) -> Feed:
        """Read the archive as a feed, preserving its line numbers."""
        return read_archive(self.archive())

    def feed_files(self, compression: str | None = None) -> str:
        """Restore the feed files and return their path. An empty archive yields one empty file."""
        location = self._restored.enter_context(ScratchDir(self.spark, "files")).child(
            "feed"
        )
        export_feed(self.archive(), location, compression)
        if not (export_dir := Folder(self.spark, location)).has("feed_date=*"):
            export_dir.create("empty.txt")
        return location

    def stream(self, name: str, schema: StructType) -> DataFrame:
        """Stream a table's files in micro-batches of at most ``spark.feedlake.batchBytes``."""
        # Braces make the path a glob, which the file source accepts even for a single file.
        pattern = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        max_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", max_bytes
        )
        return reader.parquet(pattern)

    def new_location(self, purpose: str) -> str:
        """Return an unused path in scratch space."""
        return ScratchDir(self.spark, purpose).child(purpose)

    def new_store(self) -> FolderStore:
        """Create an empty store in scratch space."""
        return FolderStore(self.spark, self.new_location("tables"))

    def working_copy(self, *names: str) -> SwapStore:
        """Copy stored tables into a scratch store for jobs that modify them."""
        store = SwapStore(self.spark, self.new_location("tables"))
        seed_tables(self.bank, store, names)
        return store

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table to a new store and read it back."""
        store = self.new_store()
        store.overwrite(df, name)
        return store.read(name, df.schema)

    def read(self, name: str) -> DataFrame:
        """Read any table in the dataset by its full name."""
        return self.spark.read.parquet(escape_glob(f"{self.folder}/{name}.parquet"))
