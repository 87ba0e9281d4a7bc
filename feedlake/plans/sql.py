"""DuckDB reference SQL that the tests compare with the load, merge and silver query results."""

from __future__ import annotations

from pyspark.sql.types import DataType, NumericType, StructField

from feedlake.operators.sql import (
    WITH_RAW_CTES,
    WITH_TYPED_CTES,
    inferred_type_sql,
    cast_sql,
    typed_rows_sql,
)
from feedlake.schemas import (
    ACCOUNTS,
    BANK_TABLES,
    CUSTOMERS,
    STORED_TABLES,
    TEXT,
    TIME,
    TRANSACTIONS,
    TableSpec,
)


def _silver_sql(
    transactions: str, accounts: str, customers: str, dated: bool = False
) -> str:
    date_prefix = "feed_date, " if dated else ""
    return f"""
    SELECT {date_prefix}t.transactionid, t.transactiontypeid, t.transactiondatetime, t.amount,
           t.currency AS transactioncurrency, t.channel, t.merchantcategory, t.description,
           t.balanceafter, t.employeeid, a.accountid, a.branchid, a.accounttypeid, a.sortcode,
           a.accountnumber, a.opendate, a.closedate, a.status AS accountstatus,
           a.currentbalance AS accountcurrentbalance, a.currency AS accountcurrency,
           {", ".join(f"c.{name}" for name in CUSTOMERS.columns)}
    FROM {transactions} t
    JOIN {accounts} a USING ({date_prefix}accountid)
    JOIN {customers} c USING ({date_prefix}customerid)"""


def _upsert_sql(table: TableSpec, updates: str, order_by: str) -> str:
    return f"""(
    SELECT * FROM bank_{table.name} s
    WHERE NOT EXISTS (SELECT 1 FROM {updates} u WHERE u.{table.key} = s.{table.key})
    UNION ALL BY NAME
    SELECT * FROM {updates} WHERE {table.key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY {order_by}) = 1)"""


def upsert_extracts_sql(table: TableSpec, updates: str) -> str:
    """Build a subquery for the stored table after upserting the latest extract row per key."""
    return _upsert_sql(table, updates, "feed_date DESC, update_no DESC")


def _upsert_feed_sql(table: TableSpec) -> str:
    return _upsert_sql(
        table, typed_rows_sql(table), "feed_date DESC, file_name DESC, line_no DESC"
    )


def _control_total_sql(table: TableSpec, field: StructField) -> str:
    total = f"sum({field.name})" if isinstance(field.dataType, NumericType) else "NULL"
    latest = f"max({field.name})" if field.dataType == TIME else "NULL"
    return f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count, {total}::DECIMAL(38, 6) AS total,
           {latest}::TIMESTAMP AS latest
    FROM loaded_{table.name} HAVING count(*) > 0"""


CONTROL_TOTALS = (
    WITH_TYPED_CTES
    + "".join(
        f", loaded_{t.name} AS MATERIALIZED {typed_rows_sql(t)}" for t in BANK_TABLES
    )
    + " UNION ALL ".join(
        _control_total_sql(t, field) for t in BANK_TABLES for field in t.schema
    )
)

LOADED_TRANSACTIONS = f"""{WITH_TYPED_CTES}
SELECT * EXCLUDE (line_no) FROM {typed_rows_sql(TRANSACTIONS)}"""

RELOADED_ACCOUNTS = f"""{WITH_TYPED_CTES}, fed AS {typed_rows_sql(ACCOUNTS)}
SELECT * EXCLUDE (feed_date, file_name, line_no) FROM fed
UNION ALL SELECT * FROM bank_accounts WHERE NOT EXISTS (FROM fed)"""

RELOAD_LOG = f"""{WITH_TYPED_CTES},
loads AS (SELECT feed_date AS source_date, table_name, count(*) AS n FROM typed_rows GROUP BY ALL),
runs AS (SELECT feed_date, unnest((SELECT list(table_name) FROM declared)) AS table_name
         FROM (SELECT DISTINCT feed_date FROM feed_lines))
SELECT feed_date, runs.table_name,
       CASE WHEN max(loads.source_date) = feed_date THEN 'replaced'
            WHEN max(loads.source_date) < feed_date THEN 'kept' ELSE 'absent' END AS outcome,
       max(loads.source_date) AS source_date,
       coalesce(arg_max(n, loads.source_date), 0) AS row_count
FROM runs LEFT JOIN loads ON loads.table_name = runs.table_name AND loads.source_date <= feed_date
GROUP BY feed_date, runs.table_name"""

TYPED_ROWS_PER_FILE = f"""{WITH_TYPED_CTES}
SELECT table_name, feed_date, file_name, count(*) AS row_count FROM typed_rows GROUP BY ALL"""

_INVALID_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT feed_date, file_name, line_no, '{field.name}' AS column_name, table_name,
           fields[{position}] AS raw_value
    FROM typed_rows
    WHERE table_name = '{table.name}' AND trim(raw_value, ' ') <> ''
      AND {cast_sql("raw_value", field.dataType)} IS NULL"""
    for table in BANK_TABLES
    for position, field in enumerate(table.schema, start=1)
    if field.dataType != TEXT
)

UNREADABLE_VALUES = WITH_TYPED_CTES + _INVALID_VALUES_SQL

FILE_CHECKS = f"""{WITH_TYPED_CTES},
sizes AS (SELECT feed_date, file_name, count(*) AS n FROM typed_rows GROUP BY ALL),
faults AS (SELECT feed_date, file_name, count(DISTINCT line_no) AS lines, count(*) AS fields
           FROM ({_INVALID_VALUES_SQL}) GROUP BY ALL)
SELECT feed_date, file_name, coalesce(n, 0) AS row_count, coalesce(lines, 0) AS bad_rows,
       coalesce(fields, 0) AS bad_values, fields IS NULL AS accepted,
       if(accepted, row_count, 0) AS rows_stored
FROM (SELECT DISTINCT feed_date, file_name FROM feed_lines)
LEFT JOIN sizes USING (feed_date, file_name) LEFT JOIN faults USING (feed_date, file_name)"""

BRONZE_COLUMNS = f"""{WITH_RAW_CTES}
SELECT table_name, column_name, row_count, count(*) FILTER (field_value <> '') AS value_count,
       {inferred_type_sql("field_value")} AS data_type
FROM raw_values
JOIN (SELECT table_name, count(*) AS row_count FROM raw_rows GROUP BY ALL) USING (table_name)
GROUP BY table_name, column_name, row_count"""

BRONZE_ROWS_PER_FILE = f"""{WITH_RAW_CTES}
SELECT table_name, feed_date, file_name, count(*) AS row_count FROM raw_rows GROUP BY ALL"""

APPEND_LOG = f"""{WITH_RAW_CTES}
SELECT *, sum(rows_added) OVER runs::BIGINT AS rows_stored, row_number() OVER runs = 1 AS created
FROM (SELECT feed_date, table_name, count(*) AS rows_added FROM raw_rows GROUP BY ALL)
WINDOW runs AS (PARTITION BY table_name ORDER BY feed_date)"""

TRANSACTION_DETAILS = _silver_sql(
    "bank_transactions", "bank_accounts", "bank_customers"
)

DETAILS_PER_DELIVERY = WITH_TYPED_CTES + _silver_sql(
    typed_rows_sql(TRANSACTIONS),
    typed_rows_sql(ACCOUNTS),
    typed_rows_sql(CUSTOMERS),
    dated=True,
)

_NEW_TRANSACTIONS = f"""
SELECT * EXCLUDE (feed_date, file_name, line_no), feed_date FROM {typed_rows_sql(TRANSACTIONS)} f
WHERE transactionid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_transactions s WHERE s.transactionid = f.transactionid)
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY feed_date, file_name, line_no) = 1"""

INSERTED_TRANSACTIONS = WITH_TYPED_CTES + _NEW_TRANSACTIONS

DETAILS_AFTER_FEED = WITH_TYPED_CTES + _silver_sql(
    f"(SELECT * FROM bank_transactions UNION ALL BY NAME {_NEW_TRANSACTIONS})",
    _upsert_feed_sql(ACCOUNTS),
    _upsert_feed_sql(CUSTOMERS),
)

ACCOUNTS_AFTER_FEED = f"""{WITH_TYPED_CTES}
SELECT * EXCLUDE (file_name, line_no) FROM {_upsert_feed_sql(ACCOUNTS)}"""

CUSTOMERS_AFTER_EXTRACTS = f"""
SELECT * EXCLUDE (update_no) FROM {upsert_extracts_sql(CUSTOMERS, "customer_updates")}"""

DETAILS_AFTER_EXTRACTS = _silver_sql(
    "bank_transactions",
    upsert_extracts_sql(ACCOUNTS, "account_updates"),
    upsert_extracts_sql(CUSTOMERS, "customer_updates"),
)


def _conform_by_name_sql(table: TableSpec) -> str:
    """Build a query that casts raw rows to the table schema and flags valid rows in ``fits``."""
    raw_cols = ", ".join(
        f"any_value(text) FILTER (name = '{c}') AS raw_{c}" for c in table.columns
    )
    typed_cols = ", ".join(
        f"{cast_sql(f'raw_{f.name}', f.dataType)} AS {f.name}" for f in table.schema
    )
    valid_predicate = " AND ".join(
        f"(raw_{name} IS NULL OR {name} IS NOT NULL)" for name in table.columns
    )
    return f"""
    SELECT {typed_cols}, homeless = 0 AND {valid_predicate} AS fits
    FROM (SELECT {raw_cols}, count(text) FILTER (name NOT IN {table.columns}) AS homeless
          FROM named WHERE table_name = '{table.name}' GROUP BY feed_date, file_name, line_no)"""


def _appended_total_sql(table: TableSpec, field: StructField) -> str:
    total = (
        f"sum({field.name})"
        if isinstance(field.dataType, NumericType)
        else "max(NULL::INT)"
    )
    stored_filter = "FILTER (fits IS NOT false)"
    return f"""
    SELECT 'bank_{table.name}' AS table_name, '{field.name}' AS column_name,
           count(*) FILTER (fits) AS rows_added, count(*) FILTER (NOT fits) AS rows_rejected,
           count(*) {stored_filter} AS rows_stored,
           rows_stored - count({field.name}) {stored_filter} AS null_count,
           ({total} {stored_filter})::DECIMAL(38, 6) AS total
    FROM offered_{table.name}"""


APPENDED_TOTALS = (
    f"""{WITH_RAW_CTES},
named AS MATERIALIZED (
    SELECT feed_date, file_name, line_no, table_name, lower(column_name) AS name,
           arg_max_null(if(trim(field_value, ' ') = '', NULL, field_value), place) AS text
    FROM raw_pairs GROUP BY ALL)"""
    + "".join(
        f""", offered_{table.name} AS MATERIALIZED (
        {_conform_by_name_sql(table)} UNION ALL BY NAME FROM bank_{table.name})"""
        for table in STORED_TABLES
    )
    + " UNION ALL ".join(
        _appended_total_sql(t, field) for t in STORED_TABLES for field in t.schema
    )
)


def _export_sql(table: TableSpec) -> str:
    def format_field(name: str, data_type: DataType) -> str:
        if data_type == TEXT:
            return f"""if(contains({name}, '|'), '"' || {name} || '"', {name})"""
        if data_type == TIME:
            full_timestamp = f"strftime({name}, '%Y-%m-%d %H:%M:%S.%f')"
            return rf"regexp_replace({full_timestamp}, '( 00:00:00)?\.000000$', '')"
        return f"{name}::VARCHAR"

    fields = ", ".join(
        f"coalesce({format_field(f.name, f.dataType)}, '')" for f in table.schema
    )
    invalid_predicate = " OR ".join(
        rf"""regexp_matches({field.name}, '[\r\n]|^"|\|.*"|".*\|')"""
        for field in table.schema
        if field.dataType == TEXT
    )
    return f"""
    SELECT '{table.section}' AS section_name, '{"|".join(table.columns)}' AS header_text,
           concat_ws('|', {fields}) AS line_text
    FROM bank_{table.name} WHERE ({invalid_predicate}) IS NOT true"""


EXPORTED_LINES = " UNION ALL ".join(map(_export_sql, STORED_TABLES))


def _purge_stats_sql(label: str, relation: str, id_col: str, join_key: str) -> str:
    return f"""
    SELECT '{label}' AS table_name, count(*) AS rows_before, count(due) AS rows_removed,
           rows_before - rows_removed AS rows_left,
           coalesce(sum({id_col}) FILTER (due IS NULL), 0)::DECIMAL(38, 0) AS id_total
    FROM {relation} LEFT JOIN due_by_{join_key} ON due = {join_key}"""


PURGE_STATS = """
WITH due_by_customerid AS (
    SELECT customerid AS due
    FROM bank_accounts SEMI JOIN bank_customers USING (customerid)
    ANTI JOIN bank_loans USING (customerid)
    GROUP BY ALL HAVING count(*) = count(*) FILTER (closedate < DATE '2025-11-01')),
due_by_accountid AS (
    SELECT accountid AS due FROM bank_accounts LEFT JOIN due_by_customerid c ON c.due = customerid
    GROUP BY accountid HAVING count(*) = count(c.due))""" + " UNION ALL ".join(
    _purge_stats_sql(*table)
    for table in (
        ("customers", "bank_customers", "customerid", "customerid"),
        ("accounts", "bank_accounts", "accountid", "customerid"),
        ("cards", "bank_cards", "cardid", "accountid"),
        ("transactions", "bank_transactions", "transactionid", "accountid"),
        ("silver", f"({TRANSACTION_DETAILS})", "transactionid", "customerid"),
    )
)
