"""Audits of feed contents, including data that the loads would silently drop or misparse.

Most of these audits need only the feed's outline, so they are cheap after the single scan that
builds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from feedlake.functions.constants import typed_literal
from feedlake.functions.fields import FOOTER, MARKER, split_plain
from feedlake.functions.text import (
    BYTE_ORDER_MARK,
    is_blank,
    strip_byte_order_mark,
    strip_carriage_returns,
)
from feedlake.operators.records import infer_column_types
from feedlake.operators.sections import (
    SECTION_KEY,
    TYPED_PROFILE,
    raw_rows,
    read_headers,
    route_known_sections,
    route_raw,
    route_typed,
    tag_sections,
)
from feedlake.operators.versions import min_row_per_key
from feedlake.scaling.blocks import assign_blocks
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scans import scan
from feedlake.schemas import BANK_TABLES, FILE_KEY, LINE_KEY, TableSpec
from feedlake.sources.outline import Feed

_FOOTER_COUNT_PATTERN = r"\AFTR\|RECORDCOUNT\|([0-9]{1,18})\z"


def count_feed_lines(archive: DataFrame) -> DataFrame:
    """Count the total, blank, marker and footer lines of each archived file.

    This is a single aggregation with no sort: a line that starts with a byte-order mark counts
    towards its type only if it is the first line of its file.
    """
    predicates = {
        "blank_lines": is_blank,
        "marker_lines": lambda line: line.startswith(MARKER),
        "footer_lines": lambda line: line.startswith(FOOTER),
    }
    text = strip_carriage_returns(col("line_text"))
    text_after_bom = when(text.startswith(BYTE_ORDER_MARK), strip_byte_order_mark(text))
    counts = []
    for name, predicate in predicates.items():
        first_bom_line = F.min(when(predicate(text_after_bom), col("line_no")))
        bom_line_count = first_bom_line.eqNullSafe(F.min("line_no")).cast("bigint")
        counts.append((count_if(predicate(text)) + bom_line_count).alias(name))
    return archive.groupBy(*FILE_KEY).agg(count("*").alias("line_count"), *counts)


def classify_lines(feed: Feed, tables: Sequence[TableSpec] = BANK_TABLES) -> DataFrame:
    """Tag each line with its section, its role, and whether the typed load includes it."""
    routed = route_typed(feed, tables).withColumn("loaded", isnotnull("table_name"))
    tags = ["section_line", "section_name", "line_role", "loaded"]
    return feed.lines(routed, *tags).drop("line_text")


def build_section_index(
    feed: Feed, tables: Sequence[TableSpec] = BANK_TABLES
) -> DataFrame:
    """List each section with its line range, row count and outcome in the typed load."""
    sections = (
        route_typed(feed, tables)
        .filter(isnotnull("section_line"))
        .groupBy(*SECTION_KEY, "section_name", "declared_table", "in_last_section")
        .agg(
            F.max("last_line").alias("last_line"),
            _count_lines_where("line_role = 'row'").alias("row_count"),
        )
    )
    outcome = (
        when(isnull("declared_table"), "undeclared")
        .when(~col("in_last_section"), "superseded")
        .when(col("row_count") == 0, "empty")
        .otherwise("loaded")
    )
    return sections.withColumn("outcome", outcome).drop(
        "declared_table", "in_last_section"
    )


def reconcile_footer_counts(feed: Feed) -> DataFrame:
    """Compare each section's row count with its first footer to find truncated or padded files."""
    is_footer = col("line_role") == "footer"
    footer_count = regexp_extract("line_text", _FOOTER_COUNT_PATTERN, 1).try_cast(
        "bigint"
    )
    sections = (
        tag_sections(feed, TYPED_PROFILE)
        .filter(isnotnull("section_line"))
        .groupBy(*SECTION_KEY, "section_name")
        .agg(
            _count_lines_where("line_role = 'row' AND NOT after_footer").alias(
                "row_count"
            ),
            _count_lines_where("line_role = 'row' AND after_footer").alias(
                "rows_after_footer"
            ),
            F.max(when(is_footer & ~col("after_footer"), footer_count)).alias(
                "declared_count"
            ),
            bool_or(is_footer).alias("has_footer"),
        )
    )
    outcome = (
        when(~col("has_footer"), "no_footer")
        .when(isnull("declared_count"), "unreadable")
        .when(col("declared_count") != col("row_count"), "mismatch")
        .when(col("rows_after_footer") > 0, "trailing_rows")
        .otherwise("ok")
    )
    return sections.withColumn("outcome", outcome).drop("has_footer")


def detect_header_drift(
    feed: Feed, tables: Sequence[TableSpec] = BANK_TABLES
) -> DataFrame:
    """Compare each declared section's header with its schema.

    The typed load maps fields by position, so a reordered or missing column silently puts values
    in the wrong columns.
    """
    tagged = route_known_sections(tag_sections(feed, TYPED_PROFILE), tables)
    declared = tagged.filter(isnotnull("declared_table"))
    sections = declared.filter("line_role = 'marker'").join(
        read_headers(feed, declared, TYPED_PROFILE), list(SECTION_KEY), "left"
    )
    table_cols = {
        table.name: [name.lower() for name in table.columns] for table in tables
    }
    expected = element_at(
        typed_literal(table_cols, "map<string, array<string>>"), col("declared_table")
    )
    actual = split_plain(lower("header"))
    missing = array_except(expected, actual)
    extra = F.filter(actual, lambda name: ~array_contains(expected, name))
    outcome = (
        when(actual.isNull(), "no_header")
        .when(size(array_distinct(actual)) < size(actual), "doubled")
        .when(size(missing) > 0, "missing")
        .when(size(extra) > 0, "extra")
        .when(actual != expected, "reordered")
        .otherwise("ok")
    )
    return sections.select(
        *SECTION_KEY,
        col("declared_table").alias("table_name"),
        array_join(missing, ",").alias("missing_columns"),
        array_join(extra, ",").alias("extra_columns"),
        outcome.alias("outcome"),
    )


def compare_loader_row_counts(
    feed: Feed, tables: Sequence[TableSpec] = BANK_TABLES
) -> DataFrame:
    """Count rows per file and table in the typed load, in the raw load, and in only one of them.

    Both loads read the same outline, so line ranges are compared instead of individual lines.
    """
    typed = route_typed(feed, tables).selectExpr(
        *LINE_KEY, "line_count", "table_name AS typed"
    )
    raw = route_raw(feed).selectExpr(*LINE_KEY, "table_name AS raw")
    return (
        typed.join(raw, list(LINE_KEY))
        .selectExpr("*", "explode(array_distinct(array(typed, raw))) AS table_name")
        .filter(isnotnull("table_name"))
        .groupBy(*FILE_KEY, "table_name")
        .agg(
            _count_lines_where("typed = table_name").alias("typed_rows"),
            _count_lines_where("raw = table_name").alias("raw_rows"),
            _count_lines_where("raw IS DISTINCT FROM table_name").alias("typed_only"),
            _count_lines_where("typed IS DISTINCT FROM table_name").alias("raw_only"),
        )
    )


def find_duplicate_files(feed: Feed) -> DataFrame:
    """Match each file to the earliest with identical content, which an append would load twice.

    Files are compared by line count and a 128-bit fingerprint. The fingerprint combines each line's
    hashes with its position, so it is order-sensitive without any task processing a whole file.
    """
    hash_cols = ["high_bits", "low_bits"]
    fingerprints = feed.scratch.keep(
        _hash_lines(feed, hash_cols)
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("line_count"),
            *[bit_xor(xxhash64(name, "place")).alias(name) for name in hash_cols],
        )
    )
    content_key = ["line_count", *hash_cols]
    earliest_files = min_row_per_key(
        fingerprints, content_key, FILE_KEY
    ).withColumnsRenamed({"feed_date": "first_date", "file_name": "first_file"})
    return skew_join(fingerprints, earliest_files, content_key).selectExpr(
        *FILE_KEY,
        "line_count",
        "first_date",
        "first_file",
        "feed_date <> first_date OR file_name <> first_file AS resent",
    )


def detect_type_drift(feed: Feed) -> DataFrame:
    """Compare each bronze column's inferred type per delivery with the previous delivery's."""
    window = Window.partitionBy("table_name", "column_name").orderBy("feed_date")
    type_changed = coalesce(col("data_type") != col("previous_type"), lit(False))
    return (
        infer_column_types(feed.spread(raw_rows(feed)), by=["feed_date"])
        .select("table_name", "column_name", "feed_date", "data_type")
        .withColumn("previous_type", lag("data_type").over(window))
        .withColumn("changed", type_changed)
    )


def _hash_lines(feed: Feed, hash_cols: Sequence[str]) -> DataFrame:
    """Return each line's position in its file (``place``) and one independent hash per column."""
    text = strip_carriage_returns(col("line_text"))
    hashes = [xxhash64(lit(name), text).alias(name) for name in hash_cols]
    if feed.skips_numbers:
        hashed = feed.scratch.keep(feed.lines().select(*LINE_KEY, *hashes))
        blocks = assign_blocks(hashed, FILE_KEY, ["line_no"])
        return scan(blocks, FILE_KEY, ["line_no"], total={"place": lit(1)})
    offsets = scan(
        feed.outline, FILE_KEY, ["line_no"], total={"before": col("line_count")}
    )
    lines = feed.lines(
        offsets.selectExpr("*", "line_no - before AS first_line"), "first_line"
    )
    return lines.select(*FILE_KEY, *hashes, expr("line_no - first_line AS place"))


def _count_lines_where(condition: str) -> Column:
    """Return an aggregate that sums ``line_count`` over the line ranges matching ``condition``."""
    return F.sum(expr(f"if({condition}, line_count, 0)"))
