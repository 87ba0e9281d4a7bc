"""Export stored tables as feed files that the typed load can read back."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    explode,
    lit,
    pmod,
    rpad,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from feedlake.files import Folder
from feedlake.functions.constants import typed_literal, union_all
from feedlake.functions.fields import FOOTER, MARKER
from feedlake.scaling.concurrency import run_concurrently
from feedlake.scaling.scratch import ScratchDir
from feedlake.schemas import STORED_TABLES, TEXT, TIME, TableSpec
from feedlake.sources.stores import TableStore, as_store

_LINES_SCHEMA = "section int, line string, writable boolean"


@dataclass(frozen=True)
class ExportReport:
    """Per-table counts of exported rows and of rows that the feed format cannot represent."""

    rows: dict[str, int]
    set_aside: dict[str, int]


def export_tables(
    spark: SparkSession,
    source: TableStore | str,
    output_path: str,
    quarantine_path: str,
    tables: Sequence[TableSpec] = STORED_TABLES,
    rows_per_file: int = 1_000_000,
) -> ExportReport:
    """Export the tables as feed files, overwriting ``output_path``.

    Each file can be loaded independently and has at most one section per table, with an accurate
    row count. Rows with strings that would not round-trip, because of line breaks or ambiguous
    quotes, are instead serialized as JSON and written to Parquet at ``quarantine_path``.
    """
    source_dfs = as_store(spark, source).read_all(table.name for table in tables)
    serialized = [
        _serialize_rows(index, table, source_dfs[table.name])
        for index, table in enumerate(tables)
    ]
    table_name = typed_literal([table.name for table in tables], "array<string>")[
        F.col("section")
    ]
    with ScratchDir(spark, "export") as scratch:
        lines = scratch.keep(union_all(spark, serialized, _LINES_SCHEMA))
        count_rows = lines.groupBy("section", "writable").count().collect()
        counts = {(index, writable): count for index, writable, count in count_rows}
        num_files = max(1, math.ceil(sum(counts.values()) / rows_per_file))
        # Hash the row's position in the scratch table: it spreads duplicates and is deterministic.
        file_id = pmod(
            xxhash64("_metadata.file_name", "_metadata.row_index"), num_files
        ).cast("int")
        data_lines = lines.filter("writable").select(
            file_id.alias("file"), "section", "line"
        )
        file_lines = _add_control_lines(data_lines, tables).repartitionById(
            num_files, "file"
        )
        sorted_lines = file_lines.sortWithinPartitions("section", "role", "line")
        quarantined = lines.filter("NOT writable").select(
            table_name.alias("table_name"), "line"
        )
        writer = (
            sorted_lines.select("line")
            .write.mode("overwrite")
            .option("maxRecordsPerFile", 0)
        )
        run_concurrently(
            spark,
            lambda: writer.text(Folder(spark, output_path).path),
            lambda: quarantined.write.mode("overwrite").parquet(
                Folder(spark, quarantine_path).path
            ),
        )
    exported_counts, quarantined_counts = (
        {
            table.name: counts.get((index, writable), 0)
            for index, table in enumerate(tables)
        }
        for writable in (True, False)
    )
    return ExportReport(exported_counts, quarantined_counts)


def _serialize_rows(section_index: int, table: TableSpec, df: DataFrame) -> DataFrame:
    writable = lit(True)
    for text in (F.col(field.name) for field in table.schema if field.dataType == TEXT):
        has_line_break = text.contains("\n") | text.contains("\r")
        has_ambiguous_quotes = text.startswith('"') | (
            text.contains("|") & text.contains('"')
        )
        writable &= ~(has_line_break | has_ambiguous_quotes).eqNullSafe(True)
    delimited = concat_ws(
        "|", *[coalesce(_serialize_field(field), lit("")) for field in table.schema]
    )
    line = when(writable, delimited).otherwise(to_json(struct(*table.columns)))
    return df.select(lit(section_index), line, writable)


def _serialize_field(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if field.dataType == TEXT:
        return when(text.contains("|"), concat(lit('"'), text, lit('"'))).otherwise(
            text
        )
    if field.dataType == TIME:
        return (
            when(text.contains("."), rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0"))
            .when(text.endswith(" 00:00:00"), substring_index(text, " ", 1))
            .otherwise(text)
        )
    return text


def _add_control_lines(df: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Add each section's marker, header, footer and blank line, with ``role`` as the sort key."""
    opening_lines = [
        [MARKER + table.section, "|".join(table.columns)] for table in tables
    ]
    marker, header = (
        typed_literal(opening_lines, "array<array<string>>")[F.col("section")][n]
        for n in (0, 1)
    )
    footer = concat(lit(f"{FOOTER}RECORDCOUNT|"), F.col("count"))
    lines_by_role = {-2: marker, -1: header, 1: footer, 2: lit("")}
    control_map = create_map(
        *[col for role, line in lines_by_role.items() for col in (lit(role), line)]
    )
    sections = df.groupBy("file", "section").count()
    control_lines = sections.select(
        "file", "section", explode(control_map).alias("role", "line")
    )
    return df.withColumn("role", lit(0)).unionByName(control_lines)
