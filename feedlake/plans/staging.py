"""Split a feed by target table once, so that all table loads can share the result."""

from __future__ import annotations

import copy
import datetime
import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlake.operators.sections import (
    RAW_PROFILE,
    TYPED_PROFILE,
    ParsingProfile,
    attach_headers,
    route_typed,
    get_routed_rows,
)
from feedlake.scaling.joins import split_by_bloom_filter, skew_join
from feedlake.scaling.scratch import ScratchDir
from feedlake.schemas import FILE_KEY, TableSpec
from feedlake.sources.feeds import open_feed
from feedlake.sources.outline import Feed, can_broadcast_ranges

log = logging.getLogger(__name__)

# A table with at least this fraction of a feed's lines is cheaper to re-read than to stage.
_BULK_FRACTION = 1 / 3
# Fewer rows than this do not justify a separate task and output file.
_MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class LoadReport:
    """The number of lines a load read, and the rows written to each table that received any.

    Rows are counted at write time. ``skipped`` lists the files and directories that were ignored
    because their names start with ``_`` or ``.``.
    """

    lines_read: int
    rows: dict[str, int]
    skipped: tuple[str, ...] = field(default=(), kw_only=True)


class SplitFeed:
    """A feed split by table. The outline provides expected row counts before any row is parsed.

    If the outline is too large to broadcast, it is shuffle-joined to the lines once, and all
    subsequent steps read the routed rows from scratch space.
    """

    def __init__(
        self,
        feed: Feed,
        routed: DataFrame,
        profile: ParsingProfile,
        scratch: ScratchDir,
    ):
        self.scratch = scratch
        self.feed = feed
        self._profile = profile
        self._staged: DataFrame | None = None
        self._staged_tables: set[str] = set()
        self._route(routed)
        self._shuffled = not can_broadcast_ranges(routed)
        if self._shuffled:
            rows = self._in_feed.drop("names", "doubled")
            self._in_feed = scratch.keep_packed(
                rows, partition_by=["table_name", "feed_date"]
            )

    def without_files(self, files: DataFrame) -> SplitFeed:
        """Return a copy that excludes the given files, without reshuffling the feed."""
        files = files.select(*FILE_KEY)
        filtered = copy.copy(self)
        remaining_ranges = skew_join(self.routed, files, FILE_KEY, "left_anti")
        filtered._route(self.scratch.keep_unpacked(remaining_ranges))
        if self._shuffled:
            maybe_excluded, retained = split_by_bloom_filter(self._in_feed, files)
            ambiguous, _ = split_by_bloom_filter(
                maybe_excluded, filtered.routed.select(*FILE_KEY)
            )
            filtered._in_feed = retained.unionByName(
                ambiguous.join(files, list(FILE_KEY), "left_anti")
            )
        return filtered

    def stage_minor_tables(self) -> None:
        """Stage the small tables in scratch space to avoid a full feed scan for each one."""
        threshold = _BULK_FRACTION * sum(self._counts.values())
        small_tables = {
            table for table, count in self.row_counts().items() if count < threshold
        }
        if len(small_tables) > 1:
            self._stage(small_tables, ["table_name"])

    def stage_by_delivery(self) -> None:
        """Stage rows in scratch space for jobs that read one delivery at a time."""
        if len(self.deliveries()) > 1:
            self._stage(set(self.row_counts()), ["table_name", "feed_date"])
        else:
            self.stage_minor_tables()

    def all_rows(self) -> DataFrame:
        """Return the rows of all tables."""
        return self.feed.spread(self._in_feed)

    def rows(self, table: str, delivery: datetime.date | None = None) -> DataFrame:
        """Return the rows of one table, optionally filtered to a single delivery."""
        predicate = col("table_name") == table
        if delivery is not None:
            predicate &= col("feed_date") == delivery
        if table in self._staged_tables:
            rows = self._staged.filter(predicate)
            return rows.coalesce(
                self.row_counts(delivery).get(table, 0) // _MIN_ROWS_PER_TASK + 1
            )
        rows = self.feed.spread(self._in_feed.filter(predicate))
        return rows if table in self.row_counts(delivery) else rows.limit(0)

    def row_counts(self, delivery: datetime.date | None = None) -> dict[str, int]:
        """Return row counts per table, largest first, omitting tables with no rows."""
        counts: Counter[str] = Counter()
        for (table, date), count in self._counts.items():
            if table is not None and delivery in (None, date):
                counts[table] += count
        return dict(sorted(counts.items(), key=lambda entry: (-entry[1], entry[0])))

    def largest_first(self, tables: Sequence[TableSpec]) -> list[TableSpec]:
        """Sort tables by descending row count so that the largest jobs start first."""
        counts = self.row_counts()
        return sorted(tables, key=lambda table: -counts.get(table.name, 0))

    def with_rows(self, tables: Sequence[TableSpec]) -> list[TableSpec]:
        """Return the given tables that have rows in the feed, largest first."""
        return self.largest_first(
            [table for table in tables if table.name in self.row_counts()]
        )

    def deliveries(self) -> list[datetime.date]:
        """Return the sorted delivery dates, including those with no rows."""
        return sorted({date for _, date in self._counts})

    def report(self, rows_written: dict[str, int] | None = None) -> LoadReport:
        """Log and return a load report. ``rows_written`` defaults to the feed's row counts."""
        counts = self.row_counts() if rows_written is None else rows_written
        report = LoadReport(
            sum(self._counts.values()), counts, skipped=self.feed.skipped
        )
        log.info("Read %d lines and stored %s", report.lines_read, report.rows)
        return report

    def _route(self, routed: DataFrame) -> None:
        self.routed, self._staged_tables = routed, set()
        self._in_feed = get_routed_rows(self.feed, routed, self._profile)
        counts = routed.groupBy("table_name", "feed_date").sum("line_count").collect()
        self._counts = {(table, date): count for table, date, count in counts}

    def _stage(self, tables: set[str], partition_cols: Sequence[str]) -> None:
        if self._shuffled:
            return
        rows = self._in_feed.filter(col("table_name").isin(sorted(tables)))
        self._staged = self.scratch.keep_packed(
            rows.drop("names", "doubled"), partition_by=partition_cols
        )
        self._staged_tables = tables


@contextmanager
def split_typed(
    spark: SparkSession, feed: Feed | str, tables: Sequence[TableSpec]
) -> Iterator[SplitFeed]:
    """Yield a ``SplitFeed`` for the typed load, valid only inside the ``with`` block."""
    with open_feed(spark, feed) as opened, ScratchDir(spark, "staging") as scratch:
        yield SplitFeed(
            opened,
            scratch.keep_unpacked(route_typed(opened, tables)),
            TYPED_PROFILE,
            scratch,
        )


@contextmanager
def split_raw(spark: SparkSession, feed: Feed | str) -> Iterator[SplitFeed]:
    """Yield a ``SplitFeed`` with headers for the raw load, valid only inside the ``with`` block."""
    with open_feed(spark, feed) as opened, ScratchDir(spark, "staging") as scratch:
        yield SplitFeed(opened, attach_headers(opened), RAW_PROFILE, scratch)
