"""Entry points that run the load, merge and silver jobs on a data directory and return results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, inline, lit, lower

from feedlake.audits.loads import (
    profile_bronze_columns,
    compute_control_totals,
    count_rows_per_file,
)
from feedlake.functions.constants import typed_literal, inline_table, union_all
from feedlake.operators.details import SILVER_SCHEMA
from feedlake.operators.sections import (
    SECTION_KEY,
    TYPED_PROFILE,
    read_headers,
    tag_sections,
)
from feedlake.plans import chains, checked_load, merges, silver
from feedlake.plans.export import export_tables
from feedlake.plans.purge import purge_former_customers
from feedlake.plans.raw_load import SOURCE_COLUMNS, append_daily, load_raw
from feedlake.plans.typed_load import (
    load_resumable,
    load_section,
    load_typed,
    reload_daily,
)
from feedlake.scaling.concurrency import run_concurrently
from feedlake.scaling.joins import skew_join
from feedlake.schemas import (
    ACCOUNTS,
    CARDS,
    CUSTOMERS,
    DATE,
    FILE_KEY,
    SILVER_INPUTS,
    STORED_TABLES,
    TRANSACTIONS,
    extend_schema,
    get_table_spec,
)
from feedlake.sources.bronze import BronzeStore
from feedlake.sources.dataset import STORED_PREFIX, Dataset
from feedlake.sources.feeds import read_feed

_SILVER_INPUT_NAMES = tuple(table.name for table in SILVER_INPUTS)
_PURGE_STATS_SCHEMA = (
    "table_name string, rows_before bigint, rows_removed bigint, rows_left bigint,"
    " id_total decimal(38,0)"
)


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feed files into the declared tables and return control totals per column."""
    with Dataset(spark, data_dir) as data:
        store = data.new_store()
        report = load_typed(spark, data.feed_files(), store)
        return compute_control_totals(spark, store.read_all(report.rows))


def typed_load_transactions(
    spark: SparkSession, data_dir: str, section: str = TRANSACTIONS.section
) -> DataFrame:
    """Load a single feed section and return the stored rows with their source columns."""
    with Dataset(spark, data_dir) as data:
        store = data.new_store()
        table = get_table_spec(section)
        if load_section(spark, data.feed_files(), store, section).rows:
            return store.read(table.name)
        return inline_table(
            spark, [], f"feed_date date, file_name string, {table.schema.toDDL()}"
        )


def typed_reload_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the typed tables for each delivery and return each table's state after each run."""
    with Dataset(spark, data_dir) as data:
        return data.publish(
            reload_daily(spark, data.feed_files(), data.new_store()), "reload_log"
        )


def typed_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a typed load after one table, resume it, and return row counts per table and file."""
    with Dataset(spark, data_dir) as data:
        feed = data.feed_files()
        store = data.new_store()
        progress = data.new_location("progress")
        first_run = load_resumable(spark, feed, store, progress, max_tables=1)
        resumed_run = load_resumable(spark, feed, store, progress)
        return count_rows_per_file(
            spark, store.read_all([*first_run.rows, *resumed_run.rows])
        )


def typed_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the feed files without an unreadable value; the verdict on every file."""
    with Dataset(spark, data_dir) as data:
        store = data.new_store()
        checked_load.load_strict(spark, data.feed_files(), store)
        return store.read(checked_load.FILE_CHECKS)


def typed_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the good feed rows and quarantine the others; one row per unreadable value."""
    data = Dataset(spark, data_dir)
    store = data.new_store()
    checked_load.load_with_quarantine(spark, data.feed(), store)
    problems = store.read(checked_load.QUARANTINE).select("*", inline("problems"))
    return problems.select(
        *FILE_KEY, "line_no", "column_name", "table_name", "raw_value"
    )


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed section into a bronze table and return the columns and inferred types."""
    with Dataset(spark, data_dir) as data:
        store = BronzeStore(spark, data.new_location("bronze"))
        report = load_raw(spark, data.feed_files(), store)
        return profile_bronze_columns(spark, store.read_all(report.rows))


def raw_append_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery to the bronze tables and return added and total row counts per run."""
    with Dataset(spark, data_dir) as data:
        log = append_daily(spark, data.feed_files(), data.new_location("bronze"))
        return data.publish(log, "append_log")


def raw_append_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed by column name to copies of the stored tables and return control totals."""
    with Dataset(spark, data_dir) as data:
        names = [table.name for table in STORED_TABLES]
        store, feed = _prepare_merge_inputs(data, *names)
        report = load_raw(spark, feed, store, quarantine="rejected-rows")
    added_counts, rejected_counts = (
        typed_literal(
            {name: counts.get(name, 0) for name in names}, "map<string, bigint>"
        )
        for counts in (report.rows, report.quarantined)
    )
    table_col = col("table_name")
    return compute_control_totals(spark, store.read_all(names)).select(
        concat(lit(STORED_PREFIX), table_col).alias("table_name"),
        "column_name",
        added_counts[table_col].alias("rows_added"),
        rejected_counts[table_col].alias("rows_rejected"),
        col("row_count").alias("rows_stored"),
        "null_count",
        "total",
    )


def feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables as feed files and read back each row with its section and header."""
    data = Dataset(spark, data_dir)
    location = data.new_location("export")
    export_tables(spark, data.bank, location, data.new_location("quarantine"))
    feed = read_feed(spark, location)
    tagged = tag_sections(feed, TYPED_PROFILE)
    with_headers = skew_join(
        tagged, read_headers(feed, tagged, TYPED_PROFILE), SECTION_KEY
    )
    rows = feed.lines(
        with_headers.filter("line_role = 'row'"), "section_name", "header"
    )
    return rows.select(
        "section_name", lower("header").alias("header_text"), "line_text"
    )


def former_customer_purge(
    spark: SparkSession, data_dir: str, closed_before: date = date(2025, 11, 1)
) -> DataFrame:
    """Purge former customers from copies of the bank and silver tables; return per-table stats."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(*_SILVER_INPUT_NAMES, CARDS.name)
    silver.build_silver(spark, store, store)
    stats = []
    for name, removed in purge_former_customers(
        store, data.table("loans"), closed_before
    ).items():
        df, remaining = store.read(name), count("*")
        id_total = coalesce(F.sum(df[0].cast("decimal(28,0)")), lit(0))
        label = "silver" if name == silver.SILVER_TABLE else name
        stats.append(
            df.agg(lit(label), remaining + removed, lit(removed), remaining, id_total)
        )
    return union_all(spark, stats, _PURGE_STATS_SCHEMA)


def write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the accounts table with the feed's accounts and return the result."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(ACCOUNTS.name)
    load_typed(spark, data.feed(), store, [ACCOUNTS])
    return store.read(ACCOUNTS.name)


def write_append_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bronze tables directly from the archive; return row counts per table and file."""
    data = Dataset(spark, data_dir)
    store = BronzeStore(spark, data.new_location("bronze"))
    report = load_raw(spark, data.feed(), store)
    return count_rows_per_file(spark, store.read_all(report.rows), SOURCE_COLUMNS)


def customer_transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table by joining each stored transaction to its account and customer."""
    data = Dataset(spark, data_dir)
    target = data.new_store()
    silver.build_silver(spark, data.bank, target)
    return target.read(silver.SILVER_TABLE)


def feed_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery's text files into typed tables and return the silver rows per delivery."""
    with Dataset(spark, data_dir) as data:
        store = data.new_store()
        chains.feed_to_silver(spark, data.feed_files(), store)
        return chains.read_deliveries(store, silver.SILVER_TABLE, SILVER_SCHEMA)


def feed_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored bank tables, then update and return the silver table."""
    with Dataset(spark, data_dir) as data:
        store, feed = _prepare_merge_inputs(data, *_SILVER_INPUT_NAMES)
        chains.run_daily(spark, feed, store)
        return store.read(silver.SILVER_TABLE)


def feed_merge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's accounts and return the table with ``feed_date`` set on upserted rows."""
    with Dataset(spark, data_dir) as data:
        store, feed = _prepare_merge_inputs(data, ACCOUNTS.name)
        merges.merge_feed(spark, feed, store, upserted=[ACCOUNTS])
        return store.read(ACCOUNTS.name, extend_schema(ACCOUNTS.schema, feed_date=DATE))


def feed_merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed transactions that are not already stored and return the inserted rows."""
    with Dataset(spark, data_dir) as data:
        store, feed = _prepare_merge_inputs(data, TRANSACTIONS.name)
        merges.merge_feed(spark, feed, store, appended=[TRANSACTIONS])
        return merges.read_last_inserted(store, TRANSACTIONS).drop("file_name")


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily customer extracts and return the table with ``feed_date`` on upserted rows."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(CUSTOMERS.name)
    merges.apply_extracts(store, CUSTOMERS, data.customer_updates())
    return store.read(CUSTOMERS.name).select(*CUSTOMERS.columns, "feed_date")


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table, then refresh it in place from the account and customer extracts."""
    data = Dataset(spark, data_dir)
    store = data.working_copy(*_SILVER_INPUT_NAMES)
    silver.build_silver(spark, store, store)
    silver.refresh_silver(store, data.account_updates(), data.customer_updates())
    return store.read(silver.SILVER_TABLE)


def _prepare_merge_inputs(data: Dataset, *table_names: str) -> list:
    """Concurrently prepare a store with copies of the given tables and the gzipped feed files."""
    return run_concurrently(
        data.spark,
        lambda: data.working_copy(*table_names),
        lambda: data.feed_files("gzip"),
    )
