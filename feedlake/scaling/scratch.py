"""Scratch storage for intermediate results that survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from feedlake.files import Folder, escape_glob
from feedlake.scaling.sizes import fits_one_task
from feedlake.session import parquet_compression_options, session_defaults

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="feedlake-", ignore_cleanup_errors=True, delete=False
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


class ScratchDir(Folder):
    """A unique temporary directory under the cluster's checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it lasts for the lifetime
    of the application, so DataFrames that read from it stay valid.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/feedlake-{purpose}-{uuid.uuid4().hex}"
        )
        self._own = self._to_path(self.path)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete this scratch directory and all its contents."""
        self._fs.delete(self._own, True)
        self._fs.cancelDeleteOnExit(self._own)

    def keep(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the files back.

        This truncates lineage, survives executor loss and gives the optimizer size statistics.
        """
        path = self.child(uuid.uuid4().hex)
        rows.write.options(**options).partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(path))

    def keep_and_release(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and free the shuffle files without waiting for garbage collection."""
        with session_defaults(self.spark, _SHUFFLE_CLEANUP_SETTINGS):
            return self.keep(rows)

    def keep_packed(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize a large DataFrame with the same compression as stored tables."""
        return self.keep(rows, partition_by, **parquet_compression_options(self.spark))

    def keep_unpacked(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` uncompressed to avoid underestimating the size of repetitive data."""
        return self.keep(
            rows, **{"compression": "none", "parquet.enable.dictionary": "false"}
        )

    def keep_if_large(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` unless the input is small enough that recomputing is cheaper."""
        return rows if fits_one_task(rows) else self.keep(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the lifetime of the application. See :meth:`ScratchDir.keep`."""
    return ScratchDir(rows.sparkSession, "table").keep(rows)
