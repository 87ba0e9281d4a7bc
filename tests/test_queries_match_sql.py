"""Every query with a fixed result, against an independent statement of it in DuckDB SQL."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from feedlake.audits import queries as audits
from feedlake.audits import sql as audits_sql
from feedlake.history import queries as history
from feedlake.history import sql as history_sql
from feedlake.operators import queries as operators
from feedlake.operators import sql as operators_sql
from feedlake.plans import queries as plans
from feedlake.plans import sql as plans_sql
from feedlake.reports import queries as reports
from feedlake.reports import sql as reports_sql
from feedlake.session import session_settings
from feedlake.streaming import queries as streaming
from feedlake.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql
from tests.helpers import LARGE_SCALE_CONF, get_physical_plan

SQL_BY_QUERY = {
    plans.typed_load: plans_sql.CONTROL_TOTALS,
    plans.raw_load: plans_sql.BRONZE_COLUMNS,
    plans.customer_transaction_details: plans_sql.TRANSACTION_DETAILS,
    plans.feed_to_silver: plans_sql.DETAILS_PER_DELIVERY,
    plans.feed_daily_run: plans_sql.DETAILS_AFTER_FEED,
    plans.typed_load_transactions: plans_sql.LOADED_TRANSACTIONS,
    plans.typed_reload_daily: plans_sql.RELOAD_LOG,
    plans.raw_append_daily: plans_sql.APPEND_LOG,
    plans.typed_load_restart: plans_sql.TYPED_ROWS_PER_FILE,
    plans.typed_load_strict: plans_sql.FILE_CHECKS,
    plans.typed_load_quarantine: plans_sql.UNREADABLE_VALUES,
    plans.feed_merge_accounts: plans_sql.ACCOUNTS_AFTER_FEED,
    plans.feed_merge_transactions: plans_sql.INSERTED_TRANSACTIONS,
    plans.customers_upsert: plans_sql.CUSTOMERS_AFTER_EXTRACTS,
    plans.silver_incremental_refresh: plans_sql.DETAILS_AFTER_EXTRACTS,
    plans.raw_append_existing: plans_sql.APPENDED_TOTALS,
    plans.feed_export: plans_sql.EXPORTED_LINES,
    plans.former_customer_purge: plans_sql.PURGE_STATS,
    plans.write_overwrite: plans_sql.RELOADED_ACCOUNTS,
    plans.write_append_routed: plans_sql.BRONZE_ROWS_PER_FILE,
    operators.scan_feed_lines: operators_sql.NUMBERED_LINES,
    operators.scan_table: operators_sql.STORED_TRANSACTIONS,
    operators.clean_lines: operators_sql.STRIPPED_LINES,
    operators.tag_sections: operators_sql.RAW_LINE_ROLES,
    operators.apply_footers: operators_sql.LINES_INSIDE_SECTIONS,
    operators.bind_headers: operators_sql.ROWS_WITH_HEADERS,
    operators.route_known_sections: operators_sql.DECLARED_SECTION_ROWS,
    operators.keep_last_section: operators_sql.LAST_SECTION_ROWS,
    operators.count_table_rows: operators_sql.ROWS_PER_TABLE,
    operators.skip_empty_tables: operators_sql.TABLES_PER_DELIVERY,
    operators.split_delimited: operators_sql.SPLIT_FIELDS,
    operators.name_columns: operators_sql.ACCOUNT_TEXTS,
    operators.blank_to_null: operators_sql.FILLED_CUSTOMER_TEXTS,
    operators.cast_integers: operators_sql.INTEGER_FIELDS,
    operators.cast_decimals: operators_sql.DECIMAL_FIELDS,
    operators.cast_timestamps: operators_sql.TIME_FIELDS,
    operators.keep_strings: operators_sql.TEXT_FIELDS,
    operators.conform_to_schema: operators_sql.TYPED_LOANS,
    operators.raw_records: operators_sql.NAMED_VALUES,
    operators.union_sections: operators_sql.ACCOUNT_TEXTS_BY_NAME,
    operators.infer_column_types: operators_sql.INFERRED_TYPES,
    operators.raw_customers_conformed: operators_sql.CUSTOMERS_BY_NAME,
    operators.join_transaction_accounts: operators_sql.TRANSACTIONS_WITH_ACCOUNTS,
    operators.join_account_customers: operators_sql.ACCOUNTS_WITH_CUSTOMERS,
    operators.project_transaction_details: plans_sql.TRANSACTION_DETAILS,
    audits.feed_line_counts: audits_sql.LINE_COUNTS,
    audits.feed_line_roles: audits_sql.LINE_ROLES,
    audits.feed_section_index: audits_sql.SECTION_INDEX,
    audits.footer_reconciliation: audits_sql.FOOTER_RECONCILIATION,
    audits.header_drift: audits_sql.HEADER_DRIFT,
    audits.loader_disagreement: audits_sql.LOADER_DISAGREEMENT,
    audits.resent_files: audits_sql.RESENT_FILES,
    audits.raw_type_drift: audits_sql.TYPE_DRIFT,
    audits.feed_ragged_rows: audits_sql.RAGGED_ROWS,
    audits.feed_delivery_volumes: audits_sql.DELIVERY_VOLUMES,
    audits.feed_posting_delays: audits_sql.POSTING_DELAYS,
    audits.feed_ignored_corrections: audits_sql.IGNORED_CORRECTIONS,
    audits.orphan_keys: audits_sql.ORPHAN_KEYS,
    audits.duplicate_keys: audits_sql.DUPLICATE_KEYS,
    audits.transactions_deduplicate: audits_sql.DEDUPLICATED_TRANSACTIONS,
    audits.silver_reconciliation: audits_sql.SILVER_RECONCILIATION,
    audits.column_profile: audits_sql.COLUMN_PROFILE,
    audits.transaction_account_conflicts: audits_sql.ACCOUNT_CONFLICTS,
    audits.balance_breaks: audits_sql.BALANCE_BREAKS,
    audits.double_charges: audits_sql.DOUBLE_CHARGES,
    audits.extract_balance_reconciliation: audits_sql.EXTRACT_BALANCES,
    audits.stale_cards: audits_sql.STALE_CARDS,
    audits.loan_schedule_gaps: audits_sql.SCHEDULE_GAPS,
    history.accounts_day_compare: history_sql.ACCOUNTS_DAY_TO_DAY,
    history.customer_change_log: history_sql.CUSTOMER_CHANGES,
    history.accounts_history: history_sql.ACCOUNTS_HISTORY,
    history.transactions_as_of: history_sql.TRANSACTIONS_AS_OF,
    history.branch_daily_positions: history_sql.BRANCH_DAILY_POSITIONS,
    reports.transaction_details_enriched: reports_sql.ENRICHED_TRANSACTIONS,
    reports.loan_payment_details: reports_sql.LOAN_PAYMENT_DETAILS,
    reports.loan_arrears: reports_sql.LOAN_ARREARS,
    reports.account_monthly_statements: reports_sql.MONTHLY_STATEMENTS,
    reports.account_daily_balances: reports_sql.DAILY_BALANCES,
    reports.account_interest_accrual: reports_sql.ACCRUED_INTEREST,
    reports.dormant_accounts: reports_sql.DORMANT_ACCOUNTS,
    reports.overdraft_spells: reports_sql.OVERDRAFT_SPELLS,
    reports.transaction_velocity: reports_sql.TRANSACTION_VELOCITY,
    reports.customer_overview: reports_sql.CUSTOMER_OVERVIEW,
    reports.segment_category_spend: reports_sql.SEGMENT_CATEGORY_SPEND,
    reports.kyc_exposure: reports_sql.KYC_EXPOSURE,
    reports.customer_identity_groups: reports_sql.IDENTITY_GROUPS,
    reports.branch_flow_rollup: reports_sql.BRANCH_FLOWS,
    reports.top_customers_per_branch: reports_sql.TOP_CUSTOMERS,
    reports.employee_hierarchy: reports_sql.EMPLOYEE_HIERARCHY,
    streaming.stream_feed_ingest: plans_sql.BRONZE_ROWS_PER_FILE,
    streaming.stream_silver: plans_sql.TRANSACTION_DETAILS,
    streaming.stream_accounts_upsert: streaming_sql.CURRENT_ACCOUNTS,
    streaming.stream_transactions_distinct: streaming_sql.DISTINCT_TRANSACTIONS,
    streaming.stream_channel_totals: streaming_sql.CHANNEL_TOTALS,
    streaming.stream_account_balances: streaming_sql.ACCOUNT_BALANCES,
}

# The sample data runs as a small job would. The awkward data takes the paths meant for huge
# tables, in a session whose time zone and cast rules differ from the usual ones.
CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": {
        **LARGE_SCALE_CONF,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    },
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def runs(request, spark):
    """A data folder and the selected queries' results on it. Small jobs are run a few at a time."""
    data_dir = request.getfixturevalue(request.param)
    tests = [
        t.callspec.params for t in request.session.items if t.module is request.module
    ]
    plans_of = defaultdict(str)
    start_writer = DataFrameWriter.__init__

    def note_plan(writer, rows):
        plans_of[spark.sparkContext.getLocalProperty("query")] += get_physical_plan(
            rows
        )
        start_writer(writer, rows)

    def run(query):
        """The plans of the result and of every table written on the way, and the result."""
        spark.sparkContext.setLocalProperty("query", query.__name__)
        result = query(spark, data_dir)
        return (
            plans_of.pop(query.__name__, "") + get_physical_plan(result),
            result.toArrow(),
        )

    with session_settings(
        spark, CONF_BY_DATASET[request.param]
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", note_plan)
        pool = ThreadPoolExecutor(6)
        selected = [test["query"] for test in tests if test["runs"] == request.param]
        yield data_dir, {query: pool.submit(run, query) for query in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_without_python_or_cross_joins(runs, query, tmp_path):
    data_dir, results = runs
    plan, result = results[query].result()
    assert result.num_rows > 0
    assert_matches_sql(result, SQL_BY_QUERY[query], data_dir, tmp_path)
    for operator in ("EvalPython", "CartesianProduct", "NestedLoopJoin"):
        assert operator not in plan
