"""DuckDB reference SQL that the tests compare with the final output of the streaming queries."""

from __future__ import annotations

from feedlake.operators.sql import FLOW_AGGREGATES
from feedlake.plans.sql import upsert_extracts_sql
from feedlake.schemas import ACCOUNTS

CURRENT_ACCOUNTS = f"""
SELECT * EXCLUDE (update_no), update_no FROM {upsert_extracts_sql(ACCOUNTS, "account_updates")}"""

DISTINCT_TRANSACTIONS = "SELECT DISTINCT * FROM bank_transactions"

CHANNEL_TOTALS = f"""
SELECT date_trunc('hour', transactiondatetime) AS hour_start, channel, currency, {FLOW_AGGREGATES}
FROM bank_transactions WHERE transactiondatetime IS NOT NULL GROUP BY ALL"""

ACCOUNT_BALANCES = """
SELECT accountid, transactiondatetime AS last_time, transactionid AS last_id,
       balanceafter AS balance, min(balanceafter) OVER account AS lowest_balance,
       count(*) OVER account AS transaction_count
FROM bank_transactions
WHERE accountid IS NOT NULL AND transactiondatetime IS NOT NULL AND balanceafter IS NOT NULL
WINDOW account AS (PARTITION BY accountid)
QUALIFY row_number() OVER (account ORDER BY
    transactiondatetime DESC, transactionid DESC NULLS LAST, balanceafter DESC) = 1"""
