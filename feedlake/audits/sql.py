"""What the audits return, in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from feedlake.operators.sql import (
    WITH_ALL_CTES,
    FILE_LINES_CTES,
    FLOW_AGGREGATES,
    WITH_RAW_CTES,
    WITH_TYPED_CTES,
    descending_order_sql,
    inferred_type_sql,
    deduplicate_by_id_sql,
    typed_rows_sql,
)
from feedlake.schemas import (
    ACCOUNTS,
    CARDS,
    FOREIGN_KEYS,
    SILVER_INPUTS,
    STORED_TABLES,
    TEXT,
    TRANSACTIONS,
)

LINE_COUNTS = f"""WITH {FILE_LINES_CTES}
SELECT feed_date, file_name, count(*) AS line_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_lines,
       count(*) FILTER (starts_with(text, 'HDR|')) AS marker_lines,
       count(*) FILTER (starts_with(text, 'FTR|')) AS footer_lines
FROM file_lines GROUP BY ALL"""

LINE_ROLES = f"""{WITH_TYPED_CTES}
SELECT feed_date, file_name, line_no, section_line, section_name, line_role,
       line_role = 'row' AND table_name IS NOT NULL AND is_last AS loaded
FROM typed_lines"""

SECTION_INDEX = f"""{WITH_TYPED_CTES}
SELECT feed_date, file_name, section_line, section_name, max(line_no) AS last_line,
       count(*) FILTER (line_role = 'row') AS row_count,
       CASE WHEN count(table_name) = 0 THEN 'undeclared'
            WHEN NOT bool_and(is_last) THEN 'superseded'
            WHEN row_count = 0 THEN 'empty' ELSE 'loaded' END AS outcome
FROM typed_lines WHERE section_line IS NOT NULL
GROUP BY feed_date, file_name, section_line, section_name"""

FOOTER_RECONCILIATION = rf"""{WITH_TYPED_CTES},
footers AS (
    SELECT feed_date, file_name, section_line, min(line_no) AS footer_line,
           try_cast(regexp_extract(arg_min(text, line_no), '^FTR\|RECORDCOUNT\|(\d{{1,18}})$', 1)
                    AS BIGINT) AS declared_count
    FROM typed_lines WHERE line_role = 'footer' GROUP BY ALL)
SELECT feed_date, file_name, section_line, section_name,
       count(*) FILTER (line_role = 'row' AND coalesce(line_no < footer_line, true)) AS row_count,
       count(*) FILTER (line_role = 'row' AND line_no > footer_line) AS rows_after_footer,
       declared_count,
       CASE WHEN footer_line IS NULL THEN 'no_footer'
            WHEN declared_count IS NULL THEN 'unreadable'
            WHEN declared_count <> row_count THEN 'mismatch'
            WHEN rows_after_footer > 0 THEN 'trailing_rows' ELSE 'ok' END AS outcome
FROM typed_lines LEFT JOIN footers USING (feed_date, file_name, section_line)
WHERE section_line IS NOT NULL
GROUP BY feed_date, file_name, section_line, section_name, footer_line, declared_count"""

HEADER_DRIFT = f"""{WITH_TYPED_CTES},
headers AS (
    SELECT feed_date, file_name, section_line, table_name, names,
           string_split(lower(max(text) FILTER (line_role = 'header')), '|') AS found
    FROM typed_lines WHERE table_name IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, [name FOR name IN names IF NOT list_contains(found, name)] AS missing,
           [name FOR name IN found IF NOT list_contains(names, name)] AS extra
    FROM headers)
SELECT feed_date, file_name, section_line, table_name,
       if(found IS NULL, NULL, coalesce(array_to_string(missing, ','), '')) AS missing_columns,
       if(found IS NULL, NULL, coalesce(array_to_string(extra, ','), '')) AS extra_columns,
       CASE WHEN found IS NULL THEN 'no_header'
            WHEN list_unique(found) < len(found) THEN 'doubled'
            WHEN len(missing) > 0 THEN 'missing' WHEN len(extra) > 0 THEN 'extra'
            WHEN found <> names THEN 'reordered' ELSE 'ok' END AS outcome
FROM compared"""

LOADER_DISAGREEMENT = f"""{WITH_ALL_CTES}
SELECT feed_date, file_name, table_name, count(text) AS typed_rows, count(header) AS raw_rows,
       count(*) - count(header) AS typed_only, count(*) - count(text) AS raw_only
FROM typed_rows FULL JOIN raw_rows USING (feed_date, file_name, table_name, line_no)
GROUP BY ALL"""

RESENT_FILES = f"""WITH {FILE_LINES_CTES},
files AS (SELECT feed_date, file_name, list(text ORDER BY line_no) AS content
          FROM file_lines GROUP BY ALL)
SELECT feed_date, file_name, len(content) AS line_count,
       first_value(feed_date) OVER copies AS first_date,
       first_value(file_name) OVER copies AS first_file, row_number() OVER copies > 1 AS resent
FROM files WINDOW copies AS (PARTITION BY content ORDER BY feed_date, file_name)"""

TYPE_DRIFT = f"""{WITH_RAW_CTES}
SELECT *, lag(data_type) OVER (PARTITION BY table_name, column_name ORDER BY feed_date)
           AS previous_type,
       coalesce(previous_type <> data_type, false) AS changed
FROM (SELECT table_name, column_name, feed_date, {inferred_type_sql("field_value")} AS data_type
      FROM raw_values GROUP BY table_name, column_name, feed_date)"""

RAGGED_ROWS = f"""{WITH_TYPED_CTES}
SELECT feed_date, file_name, table_name,
       count(*) FILTER (len(fields) < len(names)) AS short_rows,
       count(*) FILTER (len(fields) > len(names)) AS long_rows,
       sum(len([1 FOR field IN fields[len(names) + 1:] IF trim(field, ' ') <> '']))::BIGINT
           AS lost_values,
       min(line_no) AS first_line
FROM typed_rows JOIN declared USING (table_name) WHERE len(fields) <> len(names) GROUP BY ALL"""

DELIVERY_VOLUMES = f"""{WITH_TYPED_CTES},
days AS (SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE
                    AS feed_date FROM feed_lines),
expected AS (SELECT feed_date, unnest((SELECT list(table_name) FROM declared)) AS table_name,
                    feed_date IN (SELECT feed_date FROM feed_lines) AS came FROM days),
volumes AS (SELECT feed_date, table_name, came, count(line_no) AS row_count
            FROM expected LEFT JOIN typed_rows USING (feed_date, table_name) GROUP BY ALL)
SELECT feed_date, table_name, row_count, usual_rows,
       CASE WHEN came AND deliveries < 3 THEN 'first'
            WHEN row_count = 0 AND usual_rows > 0 THEN 'missing'
            WHEN row_count < usual_rows / 2 THEN 'low' WHEN row_count > usual_rows * 2 THEN 'high'
            ELSE 'ok' END AS outcome
FROM volumes v, LATERAL (
    SELECT median(earlier) AS usual_rows, count(*) AS deliveries FROM (
        SELECT e.row_count AS earlier FROM volumes e
        WHERE e.came AND e.table_name = v.table_name AND e.feed_date < v.feed_date
        ORDER BY e.feed_date DESC LIMIT 7))"""

POSTING_DELAYS = f"""{WITH_TYPED_CTES}
SELECT feed_date, (feed_date - transactiondatetime::DATE)::INT AS age_days, currency, {FLOW_AGGREGATES}
FROM {typed_rows_sql(TRANSACTIONS)} GROUP BY ALL"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(sent.{name} IS DISTINCT FROM kept.{name}, '{name}', NULL)"
    for name in TRANSACTIONS.columns
)

IGNORED_CORRECTIONS = f"""{WITH_TYPED_CTES},
sent AS MATERIALIZED {typed_rows_sql(TRANSACTIONS)},
kept AS (
    SELECT *, 'stored' AS kept_from FROM {deduplicate_by_id_sql(TRANSACTIONS)}
    UNION ALL BY NAME
    SELECT *, 'feed' AS kept_from FROM sent ANTI JOIN bank_transactions USING (transactionid)
    QUALIFY row_number() OVER (
        PARTITION BY transactionid ORDER BY feed_date, file_name, line_no) = 1)
SELECT sent.feed_date, sent.file_name, sent.line_no, transactionid, kept_from,
       concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed_columns
FROM sent JOIN kept USING (transactionid) WHERE changed_columns <> ''"""

_KEYS = {table.name: table.key for table in STORED_TABLES}

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT 'bank_{name}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
           count(*) AS row_count
    FROM bank_{name} child
    WHERE {column} IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bank_{parent} p WHERE p.{_KEYS[parent]} = child.{column})
    GROUP BY {column}"""
    for name, links in FOREIGN_KEYS.items()
    for column, parent in links.items()
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT 'bank_{name}' AS table_name, {key} AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS variants
    FROM bank_{name} t GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for name, key in _KEYS.items()
)

DEDUPLICATED_TRANSACTIONS = f"""
SELECT *, count(*) OVER id AS copies, count(DISTINCT t) OVER id AS variants
FROM bank_transactions t WHERE transactionid IS NOT NULL
WINDOW id AS (PARTITION BY transactionid)
QUALIFY row_number() OVER (id ORDER BY {descending_order_sql(TRANSACTIONS)}) = 1"""

SILVER_RECONCILIATION = """
WITH matched AS (
    SELECT *, EXISTS (SELECT 1 FROM bank_accounts a WHERE a.accountid = t.accountid) AS known,
           (SELECT count(*) FROM bank_accounts a JOIN bank_customers USING (customerid)
            WHERE a.accountid = t.accountid) AS m
    FROM bank_transactions t)
SELECT CASE WHEN accountid IS NULL THEN 'null_account' WHEN NOT known THEN 'unknown_account'
            WHEN m = 0 THEN 'no_customer' WHEN m = 1 THEN 'joined' ELSE 'multiplied' END AS outcome,
       currency, count(*) AS transaction_rows, sum(m)::BIGINT AS silver_rows,
       coalesce(sum(amount), 0) AS transaction_amount,
       coalesce(sum(amount::DECIMAL(38, 2) * m), 0) AS silver_amount
FROM matched GROUP BY ALL"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT 'bank_{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count,
           count(DISTINCT {field.name}) AS distinct_count,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({field.name}) AS n FROM bank_{table.name} GROUP BY {field.name}))
               AS top_count,
           {f"max(length({field.name}))" if field.dataType == TEXT else "NULL"}::INT AS max_length
    FROM bank_{table.name}""" for table in SILVER_INPUTS for field in table.schema)

ACCOUNT_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT accountid, '{finding}' AS finding, count(*) AS transaction_count,
           min(transactiondatetime) AS first_time, max(transactiondatetime) AS last_time
    FROM bank_transactions t
    WHERE EXISTS (SELECT 1 FROM bank_accounts a WHERE a.accountid = t.accountid AND {test})
    GROUP BY accountid"""
    for finding, test in {
        "before_open": "t.transactiondatetime::DATE < a.opendate::DATE",
        "after_close": "t.transactiondatetime::DATE > a.closedate::DATE",
        "other_currency": "t.currency <> a.currency",
    }.items()
)

BALANCE_BREAKS = """
WITH entries AS (
    SELECT DISTINCT accountid, transactiondatetime, transactionid, amount, balanceafter
    FROM bank_transactions)
SELECT *, lag(transactionid) OVER ledger AS previous_id,
       (lag(balanceafter) OVER ledger)::DECIMAL(38, 2) + amount AS expected_balance,
       balanceafter - expected_balance AS gap
FROM entries WHERE COLUMNS(*) IS NOT NULL
WINDOW ledger AS (
    PARTITION BY accountid ORDER BY transactiondatetime, transactionid, amount, balanceafter)
QUALIFY gap <> 0"""

DOUBLE_CHARGES = """
WITH payments AS (
    SELECT DISTINCT accountid, amount, description, transactiondatetime, transactionid
    FROM bank_transactions WHERE amount < 0)
SELECT *, lag(transactionid) OVER alike AS previous_id,
       lag(transactiondatetime) OVER alike AS previous_time
FROM payments WHERE COLUMNS(*) IS NOT NULL
WINDOW alike AS (
    PARTITION BY accountid, amount, description ORDER BY transactiondatetime, transactionid)
QUALIFY previous_id <> transactionid
    AND transactiondatetime <= previous_time + INTERVAL 300 SECONDS"""

EXTRACT_BALANCES = """
WITH reported AS (
    SELECT accountid, feed_date, currentbalance AS reported_balance
    FROM account_updates WHERE accountid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY accountid, feed_date ORDER BY update_no DESC) = 1),
paired AS (
    SELECT *, (SELECT balanceafter FROM bank_transactions t
               WHERE t.accountid = r.accountid AND transactiondatetime::DATE <= feed_date
                 AND balanceafter IS NOT NULL
               ORDER BY transactiondatetime DESC, transactionid DESC NULLS LAST, balanceafter DESC
               LIMIT 1) AS ledger_balance
    FROM reported r)
SELECT *, reported_balance::DECIMAL(38, 2) - ledger_balance AS difference,
       CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'match'
            ELSE 'differs' END AS outcome
FROM paired"""

STALE_CARDS = f"""
SELECT cardid, c.accountid, expirydate, closedate,
       CASE WHEN expirydate < TIMESTAMP '2025-11-30' THEN 'expired'
            WHEN a.accountid IS NULL THEN 'unknown_account'
            WHEN closedate < TIMESTAMP '2025-12-01' THEN 'account_closed' END AS reason
FROM {deduplicate_by_id_sql(CARDS)} c LEFT JOIN {deduplicate_by_id_sql(ACCOUNTS)} a ON a.accountid = c.accountid
WHERE lower(trim(c.status, ' ')) = 'active' AND reason IS NOT NULL"""

SCHEDULE_GAPS = """
WITH months AS (
    SELECT DISTINCT loanid, date_trunc('month', duedate)::DATE AS month FROM bank_loanpayments)
SELECT loanid, (earlier.month + INTERVAL 1 MONTH)::DATE AS first_missing,
       (min(later.month) - INTERVAL 1 MONTH)::DATE AS last_missing,
       (date_diff('month', earlier.month, min(later.month)) - 1)::INT AS months_missing
FROM months earlier JOIN months later USING (loanid) WHERE later.month > earlier.month
GROUP BY loanid, earlier.month HAVING months_missing > 0"""
