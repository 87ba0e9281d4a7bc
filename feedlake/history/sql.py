"""What the history queries return, in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from feedlake.operators.sql import deduplicate_by_id_sql
from feedlake.schemas import ACCOUNTS, CUSTOMERS, TIME, TableSpec


def _latest_daily_updates_sql(table: TableSpec, updates: str) -> str:
    return f"""(
    SELECT * EXCLUDE (update_no) FROM {updates} WHERE {table.key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {table.key}, feed_date ORDER BY update_no DESC) = 1)"""


def _versions_sql(table: TableSpec, updates: str) -> str:
    return f"(FROM {deduplicate_by_id_sql(table)} UNION ALL BY NAME FROM {_latest_daily_updates_sql(table, updates)})"


def _validity_periods_sql(table: TableSpec, updates: str) -> str:
    return f"""(
    SELECT * EXCLUDE (feed_date), coalesce(feed_date, DATE '-infinity') AS since,
           lead(feed_date, 1, DATE 'infinity') OVER (
               PARTITION BY {table.key} ORDER BY feed_date NULLS FIRST) AS until
    FROM {_versions_sql(table, updates)})"""


_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in ACCOUNTS.columns[1:]
)

ACCOUNTS_DAY_TO_DAY = f"""
WITH days AS {_latest_daily_updates_sql(ACCOUNTS, "account_updates")},
pairs AS (
    SELECT feed_date AS today, lag(feed_date) OVER (ORDER BY feed_date) AS previous_date
    FROM (SELECT DISTINCT feed_date FROM days) QUALIFY previous_date IS NOT NULL)
SELECT today AS feed_date, accountid, previous_date,
       CASE WHEN old.feed_date IS NULL THEN 'new' WHEN new.feed_date IS NULL THEN 'absent'
            WHEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) = '' THEN 'same' ELSE 'changed' END AS change_kind,
       if(change_kind = 'changed', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), '') AS changed_columns
FROM (FROM days JOIN pairs ON feed_date = today) AS new
FULL JOIN (FROM days JOIN pairs ON feed_date = previous_date) AS old
    USING (today, previous_date, accountid)"""


def _column_changes_sql(name: str, is_time: bool) -> str:
    text = "strftime({}, '%Y-%m-%d %H:%M:%S')" if is_time else "{}"
    return f"""
    SELECT customerid, feed_date, '{name}' AS column_name,
           {text.format(f"lag({name}) OVER dates")} AS old_value, {text.format(name)} AS new_value
    FROM versions WINDOW dates AS (PARTITION BY customerid ORDER BY feed_date NULLS FIRST)
    QUALIFY row_number() OVER dates > 1 AND lag({name}) OVER dates IS DISTINCT FROM {name}"""


_FIELD_CHANGES = " UNION ALL ".join(
    _column_changes_sql(field.name, field.dataType == TIME)
    for field in CUSTOMERS.schema.fields[1:]
)

CUSTOMER_CHANGES = (
    f"WITH versions AS {_versions_sql(CUSTOMERS, 'customer_updates')} {_FIELD_CHANGES}"
)

_ACCOUNT_COLUMNS = ", ".join(ACCOUNTS.columns)

ACCOUNTS_HISTORY = f"""
WITH changes AS (
    SELECT * FROM {_versions_sql(ACCOUNTS, "account_updates")}
    QUALIFY row({_ACCOUNT_COLUMNS}) IS DISTINCT FROM
        lag(row({_ACCOUNT_COLUMNS})) OVER (PARTITION BY accountid ORDER BY feed_date NULLS FIRST))
SELECT {_ACCOUNT_COLUMNS}, (row_number() OVER dates)::INT AS version_no, feed_date AS valid_from,
       lead(feed_date) OVER dates AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW dates AS (PARTITION BY accountid ORDER BY feed_date NULLS FIRST)"""

TRANSACTIONS_AS_OF = f"""
SELECT t.transactionid, t.accountid, t.transactiondatetime, t.amount, a.customerid, a.branchid,
       a.accounttypeid, a.status AS accountstatus, c.customersegment, c.kycstatus, c.postcode
FROM (SELECT *, coalesce(transactiondatetime::DATE, DATE '-infinity') AS day
      FROM bank_transactions) t
LEFT JOIN {_validity_periods_sql(ACCOUNTS, "account_updates")} a
    ON a.accountid = t.accountid AND a.since <= day AND day < a.until
LEFT JOIN {_validity_periods_sql(CUSTOMERS, "customer_updates")} c
    ON c.customerid = a.customerid AND c.since <= day AND day < c.until"""

BRANCH_DAILY_POSITIONS = f"""
SELECT feed_date, branchid, currency, count(*) AS account_count,
       count(*) FILTER (closedate IS NULL) AS open_accounts,
       coalesce(sum(currentbalance), 0) AS total_balance
FROM (SELECT DISTINCT feed_date FROM account_updates)
JOIN {_validity_periods_sql(ACCOUNTS, "account_updates")} ON since <= feed_date AND feed_date < until
GROUP BY ALL"""
