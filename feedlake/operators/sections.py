"""Detect the sections of a feed and route their rows to tables for each type of load.

A section is a marker ``HDR|NAME``, a header line, rows, and usually a footer ``FTR|...``. Sections
are detected on the feed's outline (see :mod:`feedlake.sources.outline`), where parser state is
tracked in a few forward-filled columns. The state resets for each file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    substr,
    try_element_at,
    validate_utf8,
    when,
)

from feedlake.functions.constants import typed_literal
from feedlake.functions.fields import FOOTER, MARKER, split_plain
from feedlake.functions.text import (
    ascii_lower,
    is_blank,
    strip_carriage_returns,
    strip_white_space,
)
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scans import scan
from feedlake.schemas import BANK_TABLES, FILE_KEY, TableSpec
from feedlake.sources.outline import Feed

#: The columns that identify a section: its file and the line number of its marker.
SECTION_KEY = (*FILE_KEY, "section_line")


@dataclass(frozen=True)
class ParsingProfile:
    """Feed parsing rules for one type of load."""

    decode: Callable[[Column], Column]
    strip: Callable[[Column], Column]
    marker_name: Callable[[Column], Column]
    footer_closes: bool


def _typed_section_name(line: Column) -> Column:
    return when(line.startswith(MARKER), substr(line, lit(len(MARKER) + 1)))


def _raw_section_name(line: Column) -> Column:
    name = _typed_section_name(line)
    return when(name.rlike(r"\A\w+\z"), ascii_lower(name))


#: For declared tables. Any text after ``HDR|`` is a section name, rows may follow a footer, padding
#: is preserved, and invalid UTF-8 bytes become replacement characters.
TYPED_PROFILE = ParsingProfile(
    make_valid_utf8, strip_carriage_returns, _typed_section_name, footer_closes=False
)

#: For bronze tables. Section names must be one word and are lowercased, a footer ends its section,
#: surrounding whitespace is trimmed, and invalid UTF-8 bytes fail the job.
RAW_PROFILE = ParsingProfile(
    validate_utf8, strip_white_space, _raw_section_name, footer_closes=True
)


def clean_lines(lines: DataFrame, profile: ParsingProfile) -> DataFrame:
    """Decode and strip ``line_text`` according to the profile."""
    decoded = lines.withColumn("line_text", profile.decode(col("line_text")))
    return decoded.withColumn("line_text", profile.strip(col("line_text")))


def tag_sections(feed: Feed, profile: ParsingProfile) -> DataFrame:
    """Tag each line range in the feed's outline with its section and role.

    ``section_line``, ``section_name``
        the nearest marker at or before the range; null before a file's first marker
    ``line_role``
        ``marker``, ``blank``, ``footer``, ``outside`` (of any section), ``header`` or ``row``
    ``after_footer``
        whether there is a footer between that marker and the range
    """
    text = col("line_text")
    line_type = (
        when(isnotnull("opens"), "marker")
        .when(is_blank(text), "blank")
        .when(text.startswith(FOOTER), "footer")
        .otherwise("content")
    )
    with_markers = clean_lines(feed.outline, profile).withColumn(
        "opens", profile.marker_name(text)
    )
    with_state = scan(
        with_markers.withColumn("kind", line_type),
        FILE_KEY,
        ["line_no"],
        previous={
            "marker": expr("if(kind = 'marker', struct(line_no, opens), NULL)"),
            "last_edge": expr("if(kind IN ('marker', 'footer'), kind, NULL)"),
            "last_filled": expr("if(kind IN ('marker', 'content'), kind, NULL)"),
        },
    )
    return with_state.selectExpr(
        *feed.outline.columns,
        "if(kind = 'marker', line_no, marker.line_no) AS section_line",
        "coalesce(opens, marker.opens) AS section_name",
        f"""CASE WHEN kind <> 'content' THEN kind
                 WHEN marker IS NULL THEN 'outside'
                 WHEN {profile.footer_closes} AND last_edge = 'footer' THEN 'outside'
                 WHEN last_filled = 'marker' THEN 'header'
                 ELSE 'row' END AS line_role""",
        "kind <> 'marker' AND last_edge <=> 'footer' AS after_footer",
    )


def route_known_sections(tagged: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Add ``declared_table``: the table declared for the section's exact name, if any."""
    table_by_section = typed_literal(
        {table.section: table.name for table in tables}, "map<string, string>"
    )
    return tagged.withColumn(
        "declared_table", try_element_at(table_by_section, "section_name")
    )


def mark_last_sections(tagged: DataFrame) -> DataFrame:
    """Add ``in_last_section``: whether this is the file's last section with that name."""
    partition_by = [*FILE_KEY, "section_name"]
    with_latest = scan(
        tagged, partition_by, ["line_no"], final={"latest": col("section_line")}
    )
    return with_latest.withColumn(
        "in_last_section", expr("section_line = latest")
    ).drop("latest")


def route_typed(feed: Feed, tables: Sequence[TableSpec] = BANK_TABLES) -> DataFrame:
    """Return the tagged outline with ``table_name``, null for line ranges the typed load skips.

    The load ingests only the rows of each file's last section per declared name. An empty last
    section therefore still supersedes the earlier ones.
    """
    tagged = route_known_sections(
        mark_last_sections(tag_sections(feed, TYPED_PROFILE)), tables
    )
    return tagged.selectExpr(
        "*",
        "if(in_last_section AND line_role = 'row', declared_table, NULL) AS table_name",
    )


def route_raw(feed: Feed) -> DataFrame:
    """Return the tagged outline with ``table_name``, null for line ranges the raw load skips.

    The load ingests the rows of every section, including undeclared and repeated sections.
    """
    tagged = tag_sections(feed, RAW_PROFILE)
    return tagged.selectExpr(
        "*", "if(line_role = 'row', section_name, NULL) AS table_name"
    )


def read_headers(feed: Feed, tagged: DataFrame, profile: ParsingProfile) -> DataFrame:
    """Return the :data:`SECTION_KEY` columns and ``header`` of every section that has a header."""
    lines = feed.single_lines(tagged.filter("line_role = 'header'"), "section_line")
    return clean_lines(lines, profile).selectExpr(*SECTION_KEY, "line_text AS header")


def split_header(df: DataFrame) -> DataFrame:
    """Split ``header`` into ``names``, and set ``doubled`` if it contains duplicate names."""
    with_names = df.withColumn("names", split_plain("header"))
    return with_names.withColumn(
        "doubled", expr("size(array_distinct(names)) < size(names)")
    )


def attach_headers(feed: Feed) -> DataFrame:
    """Join each line range from :func:`route_raw` to its section's ``header`` and column names."""
    routed = route_raw(feed)
    headers = split_header(read_headers(feed, routed, RAW_PROFILE))
    return feed.scratch.keep_unpacked(skew_join(routed, headers, SECTION_KEY, "left"))


def get_routed_rows(
    feed: Feed, routed: DataFrame, profile: ParsingProfile
) -> DataFrame:
    """Return the cleaned lines that have a ``table_name``, with their header if attached."""
    tag_columns = [
        name
        for name in ("table_name", "header", "names", "doubled")
        if name in routed.columns
    ]
    return clean_lines(
        feed.lines(routed.filter(isnotnull("table_name")), *tag_columns), profile
    )


def typed_rows(feed: Feed, tables: Sequence[TableSpec] = BANK_TABLES) -> DataFrame:
    """Return the lines that the typed load ingests, each with its ``table_name``."""
    return get_routed_rows(feed, route_typed(feed, tables), TYPED_PROFILE)


def raw_rows(feed: Feed) -> DataFrame:
    """Return the lines that the raw load ingests, each with its ``table_name`` and ``header``."""
    return get_routed_rows(feed, attach_headers(feed), RAW_PROFILE)
