"""Queries that run individual load steps on a data directory to inspect their output.

Use them to trace a line from its source file to its table and find where an unexpected value arose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, posexplode
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from feedlake.functions import fields
from feedlake.functions.values import parse_value
from feedlake.operators import conform, details, records, sections
from feedlake.operators.sections import RAW_PROFILE, TYPED_PROFILE
from feedlake.schemas import (
    ACCOUNTS,
    BANK_TABLES,
    CUSTOMERS,
    LINE_KEY,
    LOANS,
    TEXT,
    TableSpec,
)
from feedlake.sources.dataset import Dataset
from feedlake.sources.feeds import read_feed
from feedlake.sources.outline import Feed


def scan_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's text files in parallel and number the lines within each file."""
    return read_feed(spark, Dataset(spark, data_dir).feed_files()).lines()


def scan_table(
    spark: SparkSession, data_dir: str, name: str = "transactions"
) -> DataFrame:
    """Read a full table with its stored schema, as the silver job does."""
    return Dataset(spark, data_dir).table(name)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim surrounding whitespace and drop empty lines, as the raw load does."""
    return sections.clean_lines(
        _load_feed(spark, data_dir).lines(), RAW_PROFILE
    ).filter("line_text <> ''")


def tag_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each line with its section and role in the raw load (one-word section names only)."""
    feed = _load_feed(spark, data_dir)
    tag_columns = ["section_line", "section_name", "line_role"]
    return feed.lines(sections.tag_sections(feed, RAW_PROFILE), *tag_columns).drop(
        "line_text"
    )


def apply_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers and rows between each marker and its footer, which the raw load keeps."""
    feed = _load_feed(spark, data_dir)
    section_content = sections.tag_sections(feed, RAW_PROFILE).filter(
        "line_role IN ('header', 'row')"
    )
    lines = sections.clean_lines(
        feed.lines(section_content, "section_name"), RAW_PROFILE
    )
    return lines.select(*LINE_KEY, "section_name", "line_text")


def bind_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of the raw load with its section's header line."""
    df = sections.raw_rows(_load_feed(spark, data_dir))
    return df.select(*LINE_KEY, "table_name", "header", "line_text")


def route_known_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the rows of all declared sections, including superseded ones, to their target table."""
    feed = _load_feed(spark, data_dir)
    routed = sections.route_known_sections(
        sections.tag_sections(feed, TYPED_PROFILE), BANK_TABLES
    )
    matched = routed.filter("line_role = 'row' AND declared_table IS NOT NULL")
    lines = feed.lines(matched, "section_line", "declared_table")
    return lines.selectExpr(*LINE_KEY, "section_line", "declared_table AS table_name")


def keep_last_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each file's last section per table, which the typed load ingests."""
    return sections.typed_rows(_load_feed(spark, data_dir)).select(
        *LINE_KEY, "table_name", "line_text"
    )


def count_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the typed load ingests for each table."""
    routed = sections.route_typed(_load_feed(spark, data_dir)).filter(
        isnotnull("table_name")
    )
    return routed.groupBy("table_name").agg(F.sum("line_count").alias("row_count"))


def skip_empty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that each delivery would overwrite. All other tables stay unchanged."""
    routed = sections.route_typed(_load_feed(spark, data_dir)).filter(
        isnotnull("table_name")
    )
    return routed.select("feed_date", "table_name").distinct()


def split_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode typed rows into fields indexed by ``place``, without splitting on quoted pipes."""
    exploded_fields = posexplode(fields.split_delimited(col("line_text"))).alias(
        "place", "raw_value"
    )
    return sections.typed_rows(_load_feed(spark, data_dir)).select(
        *LINE_KEY, exploded_fields
    )


def name_columns(
    spark: SparkSession, data_dir: str, table: TableSpec = ACCOUNTS
) -> DataFrame:
    """Split a table's feed rows into string columns, assigning the declared names by position."""
    df = sections.typed_rows(_load_feed(spark, data_dir), [table])
    return conform.split_into_columns(df, table.columns, LINE_KEY)


def blank_to_null(
    spark: SparkSession, data_dir: str, table: TableSpec = CUSTOMERS
) -> DataFrame:
    """Return a table's feed rows as strings, with blank fields as null and the rest untrimmed."""
    parsed_columns = {name: parse_value(name, TEXT) for name in table.columns}
    return name_columns(spark, data_dir, table).withColumns(parsed_columns)


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of each integer field in the typed rows."""
    return _load_parsed_fields(spark, data_dir, IntegralType)


def cast_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decimal field in the typed rows, both raw and parsed at its declared scale."""
    return _load_parsed_fields(spark, data_dir, DecimalType)


def cast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date or time field in the typed rows, both raw and parsed to UTC."""
    return _load_parsed_fields(spark, data_dir, TimestampNTZType)


def keep_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string field in the typed rows, preserving padding and leading zeros."""
    return _load_parsed_fields(spark, data_dir, StringType)


def conform_to_schema(
    spark: SparkSession, data_dir: str, table: TableSpec = LOANS
) -> DataFrame:
    """Cast a table's feed rows to its declared schema, keeping the source line key."""
    df = sections.typed_rows(_load_feed(spark, data_dir), [table])
    return conform.conform_to_schema(df, table.schema, LINE_KEY)


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the rows of every section into name-value pairs, using the section's header."""
    feed = _load_feed(spark, data_dir)
    df = feed.spread(sections.raw_rows(feed))
    return records.explode_named_values(df, [*LINE_KEY, "table_name"]).drop("place")


def union_sections(
    spark: SparkSession, data_dir: str, table: TableSpec = ACCOUNTS
) -> DataFrame:
    """Union all of a table's sections by column name, keeping the values as strings."""
    df = sections.raw_rows(_load_feed(spark, data_dir)).filter(
        col("table_name") == table.name
    )
    return records.union_sections(df, table.columns, LINE_KEY)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type that the raw load would assign to each column, without running the load."""
    feed = _load_feed(spark, data_dir)
    inferred = records.infer_column_types(feed.spread(sections.raw_rows(feed)))
    return inferred.select("table_name", "column_name", "value_count", "data_type")


def raw_customers_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all customer sections by column name, cast to the declared schema and write them."""
    dataset = Dataset(spark, data_dir)
    with dataset.feed() as feed:
        df = sections.raw_rows(feed).filter(col("table_name") == CUSTOMERS.name)
        conformed = records.conform_by_name(df, CUSTOMERS.schema, LINE_KEY)
        return dataset.publish(conformed, CUSTOMERS.name)


def join_transaction_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored transactions to their accounts, whether or not the customer exists."""
    tables = Dataset(spark, data_dir).stored("transactions", "accounts")
    return details.join_transaction_accounts(*tables)


def join_account_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored accounts to their customers, including accounts without transactions."""
    return details.join_account_customers(
        *Dataset(spark, data_dir).stored("accounts", "customers")
    )


def project_transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows as a view that allows predicate pushdown and column pruning."""
    tables = Dataset(spark, data_dir).stored("transactions", "accounts", "customers")
    return details.build_transaction_details(*tables)


def _load_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Dataset(spark, data_dir).feed()


def _load_parsed_fields(
    spark: SparkSession, data_dir: str, type_class: type[DataType]
) -> DataFrame:
    feed = _load_feed(spark, data_dir)
    parsed = conform.parse_fields(
        feed.spread(sections.typed_rows(feed)), BANK_TABLES, type_class
    )
    return parsed.select(*LINE_KEY, "table_name", "column_name", "raw_value", "value")
