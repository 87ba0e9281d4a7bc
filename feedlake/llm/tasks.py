"""Helpers for running vectorized Arrow and NumPy functions over DataFrame partitions."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from feedlake.llm.arrays import chunk_slices
from feedlake.llm.documents import with_struct_fields
from feedlake.scaling.scratch import ScratchDir

Batches = Iterable[pa.RecordBatch]

#: Texts are processed in chunks of this many bytes to limit the size of a task's temporary arrays.
TEXT_CHUNK_BYTES = 2**20

# Each task holds several off-heap copies of a batch, so stay below Spark's 64 MB default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * TEXT_CHUNK_BYTES
_PACKAGE = __name__.partition(".")[0]
_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_init_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on the executors."""
    _prepare_session(df.sparkSession)

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(apply_and_release_memory, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[..., dict[str, object]],
    schema: str,
    *extra_columns: str,
    limit: int = TEXT_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to text chunks of about ``limit`` bytes.

    ``func`` receives the texts and ``extra_columns`` as Arrow arrays, and returns an array for
    each new column. No other column leaves the JVM.
    """
    _prepare_session(docs.sparkSession)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = _text_chunk_slices(columns[0], limit)
        results = [func(*(column[chunk] for column in columns)) for chunk in chunks]
        _release_memory()
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    return with_struct_fields(
        docs, arrow_udf(apply_in_chunks, schema)("text", *extra_columns)
    )


def iter_text_chunks(
    batches: Batches, limit: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``limit`` bytes of ``text``."""
    for batch in batches:
        for chunk in _text_chunk_slices(batch["text"], limit):
            yield batch[chunk]
        _release_memory()


def _release_memory() -> None:
    """Release unused memory so that reused Python workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    # Releasing the system pool trims the C heap, where NumPy allocates its arrays.
    pa.system_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, and ship this package to executors once per context."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    with _init_lock:
        if spark.sparkContext not in _initialized_contexts:
            _distribute_package(spark)
            _initialized_contexts.add(spark.sparkContext)


def _distribute_package(spark: SparkSession) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, files(_PACKAGE), _PACKAGE)
    scratch = ScratchDir(spark, "code")
    archive_name = f"{_PACKAGE}-sources.zip"
    scratch.create(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(scratch.child(archive_name))


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, path: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def _text_chunk_slices(
    texts: pa.Array, limit: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)
