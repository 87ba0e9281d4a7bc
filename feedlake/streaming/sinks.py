"""Streaming sinks that write micro-batches to tables idempotently."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feedlake.plans.merges import merge_changes
from feedlake.scaling.scratch import ScratchDir
from feedlake.session import session_defaults
from feedlake.sources.stores import SwapStore

# RocksDB keeps state on executor disks rather than on the heap, and changelog checkpointing
# uploads only each batch's changes. Explicit session settings take precedence, and an existing
# checkpoint keeps its original state store provider.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, str], object],
    checkpoint: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``write_fn`` with each micro-batch and its label, blocking until the query terminates.

    By default, the query stops after processing all available data. With a ``trigger_interval``
    such as ``"5 minutes"``, it polls for new data until stopped. Restarting with the same
    ``checkpoint`` resumes the query and replays the in-flight batch with the same rows and label.
    Labels are unique across all batches and streams.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    with session_defaults(stream_df.sparkSession, _STATE_SETTINGS):
        query = writer.foreachBatch(write_batch).trigger(**trigger).start()
    query.awaitTermination()


class LiveTable:
    """A large table updated incrementally from small batches of changes.

    Reads through the store see all committed batches, and a batch's cost scales with the rows it
    changes. ``merge_fn(existing_df, changes_df)`` must be idempotent and must process each value
    of ``key_columns`` independently.
    """

    def __init__(
        self,
        store: SwapStore,
        name: str,
        key_columns: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self.store = store
        self.name = name
        self._keys = key_columns
        self._merge = merge_fn

    def follow(
        self,
        changes_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None,
        output_mode: str = "update",
    ) -> None:
        """Apply a stream of changes."""
        run_stream(
            changes_df,
            lambda batch_df, _: self.apply(batch_df),
            checkpoint,
            trigger_interval,
            output_mode,
        )

    def apply(self, changes_df: DataFrame) -> None:
        """Merge one batch of changes into the table."""
        with ScratchDir(self.store.spark, "batch") as scratch:
            merge_changes(
                self.store, self.name, scratch.keep(changes_df), self._keys, self._merge
            )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.store.read(self.name)
