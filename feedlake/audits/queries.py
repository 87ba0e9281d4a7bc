"""Feed, key and ledger audit queries that run against a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from feedlake.audits import deliveries, feeds, keys, ledger, products, profile
from feedlake.schemas import SILVER_INPUTS, STORED_TABLES, TRANSACTIONS, TableSpec
from feedlake.sources.dataset import STORED_PREFIX, Dataset


def feed_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, blank, marker and footer lines in each feed file as received."""
    return feeds.count_feed_lines(Dataset(spark, data_dir).archive())


def feed_line_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feed line with its section, its role and whether the typed load includes it."""
    return feeds.classify_lines(Dataset(spark, data_dir).feed())


def feed_section_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's sections and whether the typed load includes or discards them."""
    return feeds.build_section_index(Dataset(spark, data_dir).feed())


def footer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each section's footer record count with its actual row count."""
    return feeds.reconcile_footer_counts(Dataset(spark, data_dir).feed())


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each declared section's header with its schema."""
    return feeds.detect_header_drift(Dataset(spark, data_dir).feed())


def loader_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bronze and typed row counts, including the rows exclusive to each load."""
    return feeds.compare_loader_row_counts(Dataset(spark, data_dir).feed())


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each feed file to the earliest file with identical content."""
    return feeds.find_duplicate_files(Dataset(spark, data_dir).feed())


def raw_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bronze column's inferred type per delivery and flag type changes."""
    return feeds.detect_type_drift(Dataset(spark, data_dir).feed())


def feed_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per file with missing or extra fields, which the typed load pads or truncates."""
    return deliveries.ragged_rows(Dataset(spark, data_dir).feed())


def feed_delivery_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's delivery volume with its recent median to detect missing files."""
    return deliveries.compute_delivery_volumes(Dataset(spark, data_dir).feed())


def feed_posting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each delivery's transactions by age to show how far back it affects the ledger."""
    return deliveries.compute_posting_delays(Dataset(spark, data_dir).feed())


def feed_ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed transactions with changed values that the daily merge would drop."""
    dataset = Dataset(spark, data_dir)
    return deliveries.find_ignored_corrections(
        dataset.feed(), dataset.table("transactions"), TRANSACTIONS
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the stored tables that have no parent row."""
    return _prefix_table_names(
        keys.find_orphan_keys(_load_tables(spark, data_dir, STORED_TABLES))
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the stored tables."""
    return _prefix_table_names(
        keys.find_duplicate_keys(_load_tables(spark, data_dir, STORED_TABLES))
    )


def transactions_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions by ID, quarantine conflicting rows and return the stored table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store()
    keys.deduplicate(dataset.table("transactions"), TRANSACTIONS, store)
    return store.read(TRANSACTIONS.name)


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transactions and amounts that the silver join keeps, drops or duplicates."""
    dataset = Dataset(spark, data_dir)
    return keys.reconcile_silver_join(
        *dataset.stored("transactions", "accounts", "customers")
    )


def table_preview(
    spark: SparkSession, data_dir: str, table_name: str = TRANSACTIONS.name
) -> DataFrame:
    """Return five full rows of a stored table for manual inspection."""
    return profile.preview_table(Dataset(spark, data_dir).table(table_name))


def loaded_tables_preview(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    """Return the row count and five full rows of each named stored table (default: all)."""
    stored_dfs = Dataset(spark, data_dir).bank.read_all(
        table_names or (t.name for t in STORED_TABLES)
    )
    prefixed_dfs = {STORED_PREFIX + name: df for name, df in stored_dfs.items()}
    return profile.preview_tables(spark, prefixed_dfs)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and string length for each silver input column."""
    return _prefix_table_names(
        profile.column_profile(_load_tables(spark, data_dir, SILVER_INPUTS))
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 1% random sample of distinct transactions, stratified by channel."""
    transactions_df = Dataset(spark, data_dir).table("transactions")
    return profile.stratified_sample(transactions_df, "channel", one_in=100, seed=seed)


def transaction_account_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with transactions before opening, after closing or in another currency."""
    return ledger.find_account_conflicts(
        *Dataset(spark, data_dir).stored("transactions", "accounts")
    )


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose running balance is not the previous balance plus the amount."""
    return ledger.find_balance_breaks(Dataset(spark, data_dir).table("transactions"))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments posted under different IDs within five minutes."""
    return ledger.find_duplicate_charges(Dataset(spark, data_dir).table("transactions"))


def extract_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily account extract balances with the transactions' running balances."""
    dataset = Dataset(spark, data_dir)
    return ledger.reconcile_extract_balances(
        dataset.account_updates(), dataset.table("transactions")
    )


def stale_cards(
    spark: SparkSession, data_dir: str, report_date: date = date(2025, 11, 30)
) -> DataFrame:
    """Find cards marked active that have expired or whose account is closed or unknown."""
    return products.stale_cards(
        *Dataset(spark, data_dir).stored("cards", "accounts"), report_date
    )


def loan_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months between each loan's first and last instalments."""
    return products.schedule_gaps(Dataset(spark, data_dir).table("loanpayments"))


def _load_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    names = [table.name for table in tables]
    return dict(zip(names, Dataset(spark, data_dir).stored(*names), strict=True))


def _prefix_table_names(report_df: DataFrame) -> DataFrame:
    return report_df.withColumn("table_name", concat(lit(STORED_PREFIX), "table_name"))
