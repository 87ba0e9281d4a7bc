"""Store web pages as WARC records in seekable Zstandard bundles.

::

    <location>/bundles/<name>.warc.zst   records in independent frames, then a seek table
    <location>/index/                    Parquet: record_id, bundle, frame, offset, length

Executors read and write the bundles directly, so the location must be on a file system that Arrow
supports: HDFS, S3, GCS or a shared mount. Each task attempt writes to unique file names, and Spark
commits only one attempt's index rows. Readers locate records through the index, so orphaned files
from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlake.files import Folder, escape_glob
from feedlake.llm.documents import KEY, join_results, document_key
from feedlake.llm.seekable import SeekableReader, SeekableWriter
from feedlake.llm.tasks import Batches, map_batches, iter_text_chunks
from feedlake.llm.warc_records import (
    RECORD_SCHEMA,
    format_record,
    parse_record,
    record_id,
)
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import ScratchDir, materialize
from feedlake.scaling.sizes import shuffle_partitions

INDEX_SCHEMA = "record_id string, bundle string, frame int, offset long, length long"
UNKNOWN_DATE = datetime.fromtimestamp(0, UTC)

_FRAMES_PER_READ = 16
_INDEX_ROWS_PER_BATCH = 4096


class WarcArchive:
    """Reader and writer for the WARC bundles and index at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime = UNKNOWN_DATE,
        frame_bytes: int = 2**18,
        bundle_bytes: int = 2**30,
    ) -> None:
        """Write a record for each row of ``page_id``, ``url`` and ``html`` into a new archive.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
        (nulls lowest) becomes the response record and the others become revisits that refer to it.
        A null html is an empty payload. A null url becomes ``about:blank``, and whitespace in a url
        is percent-encoded. Rows with the same id and html each get a record, with the same type and
        record id. A record longer than ``frame_bytes`` is not split, other columns are ignored, and
        empty input produces an empty archive.
        """
        if self._folder.exists("index"):
            raise FileExistsError(f"{self._folder.path} holds an archive already")
        pages = pages.select(
            col("page_id").cast("long").alias("doc_id"),
            "url",
            coalesce("html", lit("")).cast("binary").alias("text"),
        )
        bundles_uri = self._bundles()
        schema = _arrow_schema(INDEX_SCHEMA)

        def serialize_records(batches: Batches) -> Iterator[tuple[str, bytes]]:
            for chunk in iter_text_chunks(batches):
                for key, page_id, url, payload, original_key in zip(
                    *chunk.to_pydict().values()
                ):
                    record = format_record(
                        key, page_id, url, payload, captured_at, original_key
                    )
                    yield record_id(key), record

        def write_bundles(batches: Batches) -> Batches:
            index_rows = _write_bundles(
                serialize_records(batches), bundles_uri, frame_bytes, bundle_bytes
            )
            for rows in batched(index_rows, _INDEX_ROWS_PER_BATCH):
                yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

        with ScratchDir(self.spark, "revisits") as scratch:
            annotated = join_results(
                pages, _find_revisits(pages, min_revisit_bytes, scratch)
            )
            record_inputs = annotated.select(
                document_key(), "doc_id", "url", "text", "original"
            )
            index = map_batches(record_inputs, write_bundles, INDEX_SCHEMA)
            index.write.parquet(self._folder.child("index"))

    def index(self) -> DataFrame:
        """Return each record's bundle, frame, and offset and length in the decompressed frame."""
        path = escape_glob(self._folder.child("index"))
        return self.spark.read.schema(INDEX_SCHEMA).parquet(path)

    def records(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those whose ``record_id`` is in ``record_ids``.

        Only the frames that contain them are read. A revisit has no ``payload`` and references its
        response in ``refers_to_record``. Corrupt frames and payloads raise an error.
        """
        index = self.index()
        bundles_uri = self._bundles()
        schema = _arrow_schema(RECORD_SCHEMA)
        if record_ids is not None:
            index = index.join(record_ids.select("record_id"), "record_id", "left_semi")

        def read_records(batches: Batches) -> Batches:
            index_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            for records in _read_frames(index_rows, bundles_uri):
                yield pa.RecordBatch.from_pylist(
                    list(map(parse_record, records)), schema
                )

        frame_bucket = floor(col("frame") / _FRAMES_PER_READ)
        partitioned = index.repartition(
            shuffle_partitions(self.spark), "bundle", frame_bucket
        )
        return map_batches(
            partitioned.sortWithinPartitions("bundle", "frame"),
            read_records,
            RECORD_SCHEMA,
        )

    def contents(self) -> DataFrame:
        """Read the bundles and return one row per record with its full payload's size and digest.

        For a revisit, these and ``refers_to`` (a page id) come from the referenced response.
        """
        payload_size = length("payload").cast("long").alias("payload_bytes")
        records = materialize(
            self.records().select("*", payload_size).drop("payload", "url")
        )
        responses = records.where("record_type = 'response'")
        originals = responses.select(
            col("record_id").alias("refers_to_record"),
            col("page_id").alias("refers_to"),
            "payload_bytes",
            "payload_digest",
        )
        revisits = records.where("record_type = 'revisit'").drop(
            "payload_bytes", "payload_digest"
        )
        resolved = skew_join(revisits, originals.distinct(), "refers_to_record", "left")
        return responses.unionByName(resolved, allowMissingColumns=True).select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "record_id",
        )

    def _bundles(self) -> str:
        return f"{self._folder.uri()}/bundles"


def _find_revisits(pages: DataFrame, min_bytes: int, scratch: ScratchDir) -> DataFrame:
    """Map each revisit's key to its ``original`` key. Uses SHA-256, as SHA-1 can collide."""
    eligible = pages.where(length("text") >= min_bytes)
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = scratch.keep(eligible.select(document_key(), "doc_id", digest))
    originals = (
        digests.groupBy("digest")
        .agg(
            F.max(struct("doc_id", KEY))[KEY].alias("original"),
            count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    duplicates = skew_join(digests, scratch.keep(originals), "digest")
    revisits = duplicates.where(col(KEY) != col("original")).select(KEY, "original")
    return scratch.keep(revisits.distinct())


def _write_bundles(
    records: Iterator[tuple[str, bytes]],
    bundles_uri: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[tuple]:
    """Write records, rolling over to a new bundle at ``bundle_bytes``, and yield index rows."""
    fs, directory = FileSystem.from_uri(bundles_uri)
    for first_record in records:
        fs.create_dir(directory)
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(
            f"{directory}/{bundle_name}", compression=None
        ) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            for identifier, record in chain([first_record], records):
                yield identifier, bundle_name, *writer.add(record), len(record)
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_frames(index_rows: Iterable[dict], bundles_uri: str) -> Iterator[list[bytes]]:
    """Yield one list of records per frame. ``index_rows`` must be sorted by bundle and frame."""
    fs, directory = FileSystem.from_uri(bundles_uri)
    for bundle_name, bundle_rows in groupby(index_rows, itemgetter("bundle")):
        with fs.open_input_file(f"{directory}/{bundle_name}") as stream:
            reader = SeekableReader(stream)
            for frame_idx, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                frame = reader.frame(frame_idx)
                yield [
                    frame[row["offset"] : row["offset"] + row["length"]]
                    for row in frame_rows
                ]


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
