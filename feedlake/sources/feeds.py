"""Read feeds from text files or archive tables, and restore text files from an archive."""

from __future__ import annotations

import dataclasses
import datetime
import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    shiftleft,
    url_decode,
    when,
    xxhash64,
)

from feedlake.files import Folder, escape_glob
from feedlake.functions.constants import union_all
from feedlake.functions.text import BYTE_ORDER_MARK, strip_byte_order_mark
from feedlake.scaling.blocks import BLOCK_COLUMN, assign_blocks
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scans import scan
from feedlake.scaling.scratch import ScratchDir
from feedlake.scaling.sizes import idle_cores
from feedlake.schemas import FILE_KEY
from feedlake.sources.outline import (
    Feed,
    find_boundary_lines,
    link_boundary_lines,
    build_outlined_feed,
)

log = logging.getLogger(__name__)

# Matches one piece of an exported file, capturing the date, piece number and encoded file name.
_PIECE_PATH_PATTERN = r"/feed_date=([^/]+)/piece=([0-9]{5})-([^/]*)/[^/]+$"
# Longer encoded names are replaced by a hash and recorded in the _LONG_NAMES lookup table.
_MAX_NAME_LENGTH = 100
_LONG_NAMES = "_long_names"
_OFFSET_BITS = 44
_TEXT_SCAN_SCHEMA = "path string, offset bigint, modified timestamp_ltz, position bigint, line_text string"
# Spark's default would cause skew by packing a delivery's few large files into one task and
# spreading its many small files across the rest.
_FILE_OPEN_COST = "128k"


def read_feed(
    spark: SparkSession,
    location: str,
    feed_date: datetime.date | None = None,
    *,
    only: Sequence[str] = (),
) -> Feed:
    """Read a feed from one text file, all files under a directory, or the subset in ``only``.

    A file's name is its path relative to ``location``. Its date is ``feed_date`` if given, falling
    back to the last ``yyyy-MM-dd`` in its path and then its modification date. Files written by
    :func:`export_feed` keep their archived name and date. Large files are read in parallel, and
    lines are numbered from 1 in each file.

    Names that start with ``_`` or ``.`` are skipped, logged, and listed in ``Feed.skipped``.
    Raises ``ValueError`` if the location is missing or contains no other files.
    """
    folder = Folder(spark, location)
    paths = only or [folder.path]
    hidden_paths = [] if only else folder.hidden()
    skipped = report_skipped(folder, hidden_paths)
    files_df = _list_files(spark, paths) if folder.exists() else None
    if files_df is None or not len(files_df._jdf.inputFiles()):
        skipped_note = f", but for {', '.join(skipped[:5])}" if skipped else ""
        raise ValueError(
            f"The feed location {location!r} is missing or empty{skipped_note}"
        )
    lines_df = _scan_text(spark, paths)
    split_id = xxhash64("path", "offset").alias("part")

    scratch = ScratchDir(spark, "feed")
    boundaries_df = find_boundary_lines(lines_df, ["path", "offset", "modified"])
    located_df = boundaries_df.select(
        "*", split_id, *_split_location_columns(folder, feed_date)
    )
    located_df = _restore_long_names(
        located_df, [*paths, *map(folder.child, hidden_paths)]
    )
    line_counts_df = scan(
        link_boundary_lines(
            scratch.keep_if_large(located_df.drop("path", "offset", "modified"))
        ),
        FILE_KEY,
        ["split", "position"],
        total={"lines_before": expr("position - run_start + 1")},
    )
    numbered_df = line_counts_df.selectExpr(
        "*", "lines_before + 1 - run_start AS shift"
    )
    feed = build_outlined_feed(
        numbered_df,
        lines_df.select(split_id, "position", "line_text"),
        ["part"],
        scratch,
    )
    return dataclasses.replace(feed, files=files_df, skipped=skipped)


def report_skipped(folder: Folder, hidden_paths: Sequence[str]) -> tuple[str, ...]:
    """Log and return a feed location's hidden paths, excluding known metadata entries."""
    skipped = tuple(
        path
        for path in hidden_paths
        if path.split("/")[-1] not in ("_SUCCESS", _LONG_NAMES)
    )
    if skipped:
        log.warning(
            "Passing over %d names in %s: %s", len(skipped), folder.path, skipped[:20]
        )
    return skipped


def read_archive(archive_df: DataFrame) -> Feed:
    """Read a feed from an archive of ``feed_date``, ``file_name``, ``line_no`` and ``line_text``.

    Rows may be in any order. Line numbers are preserved; they must be unique within a file but may
    have gaps.
    """
    scratch = ScratchDir(archive_df.sparkSession, "feed")
    lines_df = archive_df.selectExpr(
        *FILE_KEY, "bigint(line_no) AS position", "line_text"
    )
    boundaries_df = find_boundary_lines(lines_df, FILE_KEY).selectExpr(
        "*", "0L AS split", "0L AS shift"
    )
    text = col("line_text")
    cleaned_text = when(col("starts_file"), strip_byte_order_mark(text)).otherwise(text)
    linked_df = link_boundary_lines(scratch.keep_if_large(boundaries_df)).withColumn(
        "line_text", cleaned_text
    )
    feed = build_outlined_feed(linked_df, lines_df, FILE_KEY, scratch)
    return dataclasses.replace(feed, idle_cores=idle_cores(archive_df))


def watch_feed(spark: SparkSession, location: str, files_per_batch: int) -> DataFrame:
    """Stream the ``path`` of each feed file that arrives under a directory.

    A file exported in multiple pieces is emitted once, with the path of its first piece.
    """
    files_df = spark.readStream.load(
        escape_glob(Folder(spark, location).path),
        format="binaryFile",
        schema="path string, modificationTime timestamp_ltz, length bigint, content binary",
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    return files_df.select("path").filter(
        regexp_extract("path", _PIECE_PATH_PATTERN, 2).isin("", "00000")
    )


@contextmanager
def open_feed(spark: SparkSession, feed: Feed | str) -> Iterator[Feed]:
    """Yield an existing feed and leave it open, or read one from a path and close it on exit.

    Raises ``FeedChangedError`` on entry or exit if a file has changed since the feed was opened.
    """
    if isinstance(feed, Feed):
        feed.require_unchanged()
    with (
        nullcontext(feed) if isinstance(feed, Feed) else read_feed(spark, feed)
    ) as opened_feed:
        yield opened_feed
        opened_feed.require_unchanged()


def export_feed(
    archive_df: DataFrame, location: str, compression: str | None = None
) -> None:
    """Write an archive table back to text files at a new location, byte for byte.

    The layout is ``feed_date=<date>/piece=<number>-<name>/``. A large file is written as
    several pieces in parallel, which :func:`read_feed` reassembles. A file name too long for a
    directory name is replaced by its hash and recorded in the ``_long_names`` lookup table.
    ``compression``, such as ``"gzip"``, is applied per piece, so reads stay parallel.
    """
    folder = Folder(archive_df.sparkSession, location)
    if folder.exists():
        raise FileExistsError(f"{location} exists already")
    encoded_name = expr("replace(url_encode(file_name), '%', '~')")
    is_too_long = length(encoded_name) > _MAX_NAME_LENGTH
    name_hash = expr("'@' || sha2(file_name, 256)")
    long_names_df = archive_df.select("file_name").distinct().filter(is_too_long)
    if not long_names_df.isEmpty():
        long_names_df.select(name_hash.alias("digest"), "*").write.parquet(
            folder.child(_LONG_NAMES)
        )

    # The reader strips a leading byte-order mark, so only the first piece may start with one.
    split_candidates_df = archive_df.filter(
        ~col("line_text").startswith(BYTE_ORDER_MARK)
    )
    blocks_df = assign_blocks(
        archive_df, FILE_KEY, ["line_no"], like=split_candidates_df
    )
    piece_no = (
        coalesce(BLOCK_COLUMN, lit(0)) if BLOCK_COLUMN in blocks_df.columns else lit(0)
    )
    export_name = when(is_too_long, name_hash).otherwise(encoded_name)
    sorted_df = (
        blocks_df.withColumn("number", piece_no)
        .repartition(*FILE_KEY, "number")
        .withColumn("piece", concat(lpad("number", 5, "0"), lit("-"), export_name))
        .sortWithinPartitions("feed_date", "piece", "line_no")
        .select("feed_date", "piece", "line_text")
    )
    writer = sorted_df.write.mode("append").option("maxRecordsPerFile", 0)
    writer.partitionBy("feed_date", "piece").text(location, compression=compression)


def _list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List file sizes and mtimes. ``opened`` is fixed at listing; ``now`` is refreshed per scan."""
    patterns = list(map(_all_pieces_glob, paths))
    return spark.read.load(
        patterns, format="binaryFile", recursiveFileLookup=True
    ).selectExpr(
        "path",
        "(_metadata.file_size AS length, _metadata.file_modification_time AS time) AS opened",
        "(length, modificationTime AS time) AS now",
    )


def _restore_long_names(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Resolve hashed file names using the lookup tables of the exports that contain ``paths``."""
    spark = df.sparkSession
    suffix_pattern = rf"/({_LONG_NAMES}|feed_date=[^/]+(/piece=.*)?)$"
    roots = [
        Folder(spark, root)
        for root in {re.sub(suffix_pattern, "", path) for path in paths}
    ]
    lookup_glob = f"{_LONG_NAMES}/*.parquet"
    lookup_paths = [
        f"{escape_glob(root.path)}/{lookup_glob}"
        for root in roots
        if root.has(lookup_glob)
    ]
    if not lookup_paths:
        return df
    lookup_df = (
        spark.read.parquet(*lookup_paths).distinct().toDF("file_name", "long_name")
    )
    joined_df = skew_join(df, lookup_df, "file_name", "left")
    return joined_df.withColumn("file_name", coalesce("long_name", "file_name")).drop(
        "long_name"
    )


def _scan_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files, assigning consecutive ``position`` values to the lines of each split.

    Positions must be deterministic, so every scan must produce the same splits. Split size
    depends on the executor count and the config of the session that opened the files, both
    of which may change. The files are therefore opened in an isolated session.
    """
    scan_session = spark.newSession()
    defaults = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST,
    }
    inherited_conf = scan_session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            # The config may include application-level settings, which a session cannot modify.
            with suppress(AnalysisException):
                scan_session.conf.set(key, value)
    text_df = scan_session.read.text(
        list(map(_all_pieces_glob, paths)), lineSep="\n", recursiveFileLookup=True
    )
    lines_df = text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_modification_time",
        "monotonically_increasing_id()",
        "value",
    )
    return union_all(spark, [lines_df], _TEXT_SCAN_SCHEMA)


def _all_pieces_glob(path: str) -> str:
    """Return a glob matching the path or, for an exported piece, all pieces of the same file."""
    return re.sub(
        _PIECE_PATH_PATTERN, r"/feed_date=\1/piece=?????-\3", escape_glob(path)
    )


def _split_location_columns(
    folder: Folder, feed_date: datetime.date | None
) -> list[Column]:
    """Derive a split's file key and sort order within the file from ``path`` and ``offset``."""
    is_exported = col("path").rlike(_PIECE_PATH_PATTERN)
    export_date, piece_no, export_name = (
        regexp_extract("path", _PIECE_PATH_PATTERN, n) for n in (1, 2, 3)
    )
    path_date = regexp_extract("path", r".*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    date_candidates = [
        when(is_exported, export_date),
        lit(feed_date),
        path_date,
        col("modified"),
    ]

    root_depth = folder.encoded_path().rstrip("/").count("/") - folder.is_file()
    relative_path = regexp_replace(
        "path", f"^[^/]*(//[^/]*)?(/[^/]+){{{root_depth}}}/", ""
    )
    escaped_path = replace(relative_path, lit("+"), lit("%2B"))
    encoded_name = when(
        is_exported, regexp_replace(export_name, "~|%25", "%")
    ).otherwise(escaped_path)
    base_offset = when(
        is_exported, shiftleft(piece_no.try_cast("bigint"), _OFFSET_BITS)
    ).otherwise(0)
    return [
        coalesce(*[date.try_cast("date") for date in date_candidates]).alias(
            "feed_date"
        ),
        url_decode(encoded_name).alias("file_name"),
        (base_offset + col("offset")).alias("split"),
    ]
