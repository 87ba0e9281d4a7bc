"""A feed and its outline, an index used to locate sections without shuffling the feed's rows.

How a line is parsed depends on a marker that may be gigabytes earlier in its file. However, only
*boundary lines* (markers, footers and blank lines) affect how later lines are parsed. A single
aggregation over the feed collects the boundary lines and summarizes the lines between them as
*line ranges*. This outline is much smaller than the feed, so all order-dependent processing runs
on it. The results are then attached to the lines with a range join on position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from feedlake.functions.fields import FOOTER, MARKER
from feedlake.functions.text import BYTE_ORDER_MARK, WHITE_SPACE
from feedlake.scaling.blocks import BLOCK_COLUMN, assign_blocks
from feedlake.scaling.joins import split_by_bloom_filter, skew_join
from feedlake.scaling.scans import scan
from feedlake.scaling.scratch import ScratchDir
from feedlake.scaling.sizes import WriteMetrics, fits_broadcast
from feedlake.schemas import FILE_KEY

_MAX_LINES = 2**63 - 1
# The broadcast threshold assumes compressed files, but an outline is measured uncompressed.
_BROADCAST_THRESHOLD_FACTOR = 5
# Each line is compared with every range in its bin. Bins are subdivided if any exceeds this limit.
_RANGES_PER_BIN = 64
_BIN_SLOTS = 2**20


class FeedChangedError(RuntimeError):
    """Raised when a feed file was modified after the feed was opened."""


@dataclass(frozen=True)
class Feed:
    """The lines of a set of feed files. Create instances with :mod:`feedlake.sources.feeds`.

    ``outline`` has one row per line range in a file (``feed_date``, ``file_name``), covering
    ``line_count`` lines from ``line_no`` to ``last_line``. Each boundary line gets its own range,
    which stores its ``line_text``. The next line also gets its own range, as it may be a header.

    The outline is stored in ``scratch`` until the application ends or, if the feed is used as a
    context manager, until the block exits.
    """

    outline: DataFrame
    #: The raw lines, with the ``part`` columns, ``position`` within that part and ``line_text``.
    scanned: DataFrame
    #: The columns that identify a part: either an archived file or a split of a text file.
    part: Sequence[str]
    #: Positions are grouped into range join bins of ``2**cell_bits``, about the mean range length.
    cell_bits: int
    #: Whether there are gaps in the line positions.
    skips_numbers: bool
    scratch: ScratchDir
    #: The partition count to use for parsing if the source has too few splits, otherwise 0.
    idle_cores: int = 0
    #: Whether any bin holds so many ranges that bins must be subdivided.
    crowded: bool = False
    #: For text files: each ``path`` with its size and mtime, when ``opened`` and as of ``now``.
    files: DataFrame | None = None
    #: Hidden files and directories that were skipped at the feed's location.
    skipped: tuple[str, ...] = ()

    def lines(self, ranges_df: DataFrame | None = None, *columns: str) -> DataFrame:
        """Return ``feed_date``, ``file_name``, ``line_no`` and ``line_text`` for every line.

        If ``ranges_df`` (rows of the outline) is given, return only the lines in those ranges, each
        with its range's ``columns``. The ranges are broadcast if they are small enough.
        """
        if ranges_df is None:
            ranges_df = self.outline
        elif not can_broadcast_ranges(ranges_df):
            ranges_df = self.scratch.keep_unpacked(ranges_df)

        spans_df = ranges_df.selectExpr(
            *dict.fromkeys([*self.part, *FILE_KEY, "shift", *columns]),
            "line_text AS landmark",
            "line_no - shift AS low",
            "last_line - shift AS high",
        )
        lines_df, bins_df, join_keys = self._in_cells(spans_df)
        in_range = expr("position BETWEEN low AND high")
        if can_broadcast_ranges(ranges_df):
            joined_df = lines_df.join(broadcast(bins_df), join_keys).filter(in_range)
        elif self.skips_numbers:
            # Gaps in line numbers widen the bins, so one skewed bin may hold most of a file.
            joined_df = skew_join(lines_df, bins_df, join_keys, condition=in_range)
        else:
            joined_df = lines_df.join(bins_df, join_keys).filter(in_range)
        return joined_df.selectExpr(
            *FILE_KEY,
            "position + shift AS line_no",
            "coalesce(landmark, line_text) AS line_text",
            *columns,
        )

    def single_lines(self, ranges_df: DataFrame, *columns: str) -> DataFrame:
        """Return :meth:`lines` for single-line ranges without shuffling the rest of the feed."""
        if not can_broadcast_ranges(ranges_df):
            ranges_df = self.scratch.keep_unpacked(ranges_df)
        if can_broadcast_ranges(ranges_df):
            return self.lines(ranges_df, *columns)
        positions_df = ranges_df.selectExpr(*self.part, "line_no - shift AS position")
        candidates_df, _ = split_by_bloom_filter(self.scanned, positions_df)
        return replace(self, scanned=candidates_df).lines(ranges_df, *columns)

    def identity(self) -> str:
        """Return a fingerprint of the file paths, sizes and mtimes, or of an archive's lines."""
        source_df = (
            self.scanned if self.files is None else self.files.select("path", "opened")
        )
        return (
            f"{source_df.agg(bit_xor(xxhash64(*source_df.columns))).first()[0] or 0:x}"
        )

    def require_unchanged(self) -> None:
        """Raise :class:`FeedChangedError` if any file has changed since the feed was opened."""
        if self.files is not None:
            changed_path = self.files.agg(
                F.min(expr("if(opened <> now, path, NULL)"))
            ).first()[0]
            if changed_path:
                raise FeedChangedError(
                    f"{changed_path} changed while the feed was in use"
                )

    def spread(self, lines_df: DataFrame) -> DataFrame:
        """Repartition lines across all cores for parsing, unless the feed has enough splits."""
        return (
            lines_df.repartition(self.idle_cores, "line_no")
            if self.idle_cores
            else lines_df
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.scratch.remove()

    def _in_cells(self, spans_df: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return binned lines, binned spans and join keys that match each line to only a few spans.

        If ``crowded`` is set, each bin is subdivided by the average length of its spans. The
        lengths are aggregated per hash bucket to bound the size of the broadcast table.
        """
        join_keys = [*self.part, "cell"]
        lines_df = self.scanned.withColumn(
            "cell", shiftright("position", self.cell_bits)
        )
        bins_df = _split_spans_into_bins(spans_df, self.cell_bits, "cell")
        if not self.crowded:
            return lines_df, bins_df, join_keys
        bucket = pmod(xxhash64(*join_keys), _BIN_SLOTS).alias("slot")
        sub_bin_bits = expr("int(log2(avg(high - low + 1)))").alias("fine_bits")
        sub_bin_sizes_df = broadcast(bins_df.groupBy(bucket).agg(sub_bin_bits))
        lines_df, bins_df = (
            df.select("*", bucket).join(sub_bin_sizes_df, "slot")
            for df in (lines_df, bins_df)
        )
        lines_df = lines_df.withColumn(
            "fine_cell", expr("shiftright(position, fine_bits)")
        )
        return (
            lines_df,
            _split_spans_into_bins(bins_df, "fine_bits", "fine_cell"),
            [*join_keys, "fine_cell"],
        )


def can_broadcast_ranges(ranges_df: DataFrame) -> bool:
    """Return whether :meth:`Feed.lines` can broadcast the ranges to avoid shuffling the lines."""
    return fits_broadcast(ranges_df, _BROADCAST_THRESHOLD_FACTOR)


def find_boundary_lines(lines_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate each group into one row per boundary line and one row for all other lines.

    Each row has the ``first`` and ``last`` position of its lines and their count in ``seen``.
    """
    boundary_position = when(_is_boundary_line(col("line_text")), col("position"))
    boundary_text = when(isnotnull("landmark"), col("line_text"))
    return (
        lines_df.withColumn("landmark", boundary_position)
        .groupBy(*group_cols, "landmark", boundary_text.alias("line_text"))
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            count("*").alias("seen"),
        )
    )


def link_boundary_lines(boundaries_df: DataFrame) -> DataFrame:
    """Link each :func:`find_boundary_lines` row to its predecessor by ``split`` and ``position``.

    Returns one row per boundary line and for each split's first and last non-boundary line. The
    positions from ``run_start`` up to ``position`` (exclusive) lie between a row and the previous.
    """
    order_cols = ["split", "position"]
    endpoints_df = boundaries_df.selectExpr(
        "*", "explode(array_distinct(array(first, last))) AS position"
    )
    lag_exprs = {"before": struct(*order_cols)}
    return scan(
        assign_blocks(endpoints_df, FILE_KEY, order_cols),
        FILE_KEY,
        order_cols,
        previous=lag_exprs,
    ).selectExpr(
        "*",
        "before IS NULL AS starts_file",
        "if(before.split = split, before.position + 1, position) AS run_start",
    )


def build_outlined_feed(
    linked_df: DataFrame,
    lines_df: DataFrame,
    part_cols: Sequence[str],
    scratch: ScratchDir,
) -> Feed:
    """Build a feed from the output of :func:`link_boundary_lines`.

    ``linked_df`` must have a ``shift`` column such that ``position + shift`` is the line number.
    """
    passthrough_cols = [
        name
        for name in linked_df.columns
        if name in (*part_cols, *FILE_KEY, BLOCK_COLUMN, "shift")
    ]
    metrics = WriteMetrics(
        _split_off_first_lines(
            _infer_line_ranges(linked_df, passthrough_cols), passthrough_cols
        ),
        stretches=lit(1),
        positions=col("line_count"),
        lines=col("seen"),
    )
    outline_df = scratch.keep_unpacked(metrics.rows.drop("seen"))
    avg_range_length = metrics["positions"] // max(1, metrics["stretches"])
    bin_bits = min(max(avg_range_length.bit_length() - 1, 0), 62)
    bin_counts_df = outline_df.groupBy(
        *part_cols, shiftright(expr("line_no - shift"), bin_bits)
    ).count()
    dense_bins_df = bin_counts_df.filter(col("count") > _RANGES_PER_BIN)
    feed = Feed(
        outline=outline_df,
        scanned=lines_df,
        part=part_cols,
        cell_bits=bin_bits,
        crowded=2**bin_bits > _RANGES_PER_BIN and not dense_bins_df.isEmpty(),
        skips_numbers=metrics["positions"] != metrics["lines"],
        scratch=scratch,
    )
    if not feed.skips_numbers:
        return feed
    exact_ranges_df = _split_off_first_lines(
        _scan_line_ranges(feed, passthrough_cols), passthrough_cols
    )
    return replace(feed, outline=scratch.keep_unpacked(exact_ranges_df.drop("seen")))


def _infer_line_ranges(
    linked_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Emit two ranges per row, the line itself and the preceding run, assuming no position gaps.

    ``seen`` holds the actual line count so that this assumption can be validated.
    """
    line_range = "position + shift, position + shift, 1L, line_text, if(position = first, seen, 0)"
    run_length = f"coalesce(try_subtract(position, run_start), {_MAX_LINES})"
    preceding_range = (
        f"run_start + shift, try_subtract(position + shift, 1), {run_length}, NULL, 0L"
    )
    columns = "line_no, last_line, line_count, line_text, seen"
    return linked_df.selectExpr(
        *passthrough_cols, f"stack(2, {line_range}, {preceding_range}) AS ({columns})"
    )


def _scan_line_ranges(feed: Feed, passthrough_cols: Sequence[str]) -> DataFrame:
    """Compute the exact bounds and line count of each range. This requires a second scan."""
    ranges_df = feed.outline.selectExpr(
        "*", "line_no AS stretch", "line_text AS stretch_text"
    )
    return (
        feed.lines(
            ranges_df,
            "stretch",
            "stretch_text",
            *[c for c in passthrough_cols if c not in FILE_KEY],
        )
        .groupBy(*passthrough_cols, "stretch", col("stretch_text").alias("line_text"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("line_no").alias("last_line"),
            count("*").alias("line_count"),
            count("*").alias("seen"),
        )
    )


def _split_off_first_lines(
    ranges_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Split the first line of each range into its own range, and drop empty ranges."""
    first = "line_no, line_no, least(line_count, 1L), seen"
    rest = "try_add(line_no, 1), last_line, line_count - 1, 0L"
    stack_expr = f"stack(2, {first}, {rest}) AS (line_no, last_line, line_count, seen)"
    return ranges_df.selectExpr(*passthrough_cols, "line_text", stack_expr).filter(
        "line_count > 0"
    )


def _split_spans_into_bins(
    spans_df: DataFrame, bin_bits: int | str, bin_col: str
) -> DataFrame:
    """Split each ``low`` to ``high`` span into one row per bin of ``2**bin_bits`` positions."""
    bin_ids = expr(
        f"sequence(shiftright(low, {bin_bits}), shiftright(high, {bin_bits}))"
    )
    bin_start = expr(f"shiftleft({bin_col}, {bin_bits})")
    max_offset = expr(f"shiftleft(1L, {bin_bits}) - 1")
    return spans_df.withColumn(bin_col, explode(bin_ids)).withColumns(
        {
            "low": greatest("low", bin_start),
            "high": least("high", bin_start + max_offset),
        }
    )


def _is_boundary_line(line: Column) -> Column:
    """Return whether any load could treat the line as a marker, footer or blank line."""
    starts_with_digit = (line >= "0") & (line < ":")
    marker, footer = (prefix.replace("|", r"\|") for prefix in (MARKER, FOOTER))
    return ~starts_with_digit & line.rlike(
        rf"\A(?:{BYTE_ORDER_MARK}|[{WHITE_SPACE}]*+(?:{marker}|{footer}|\z))"
    )
