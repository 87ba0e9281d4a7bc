"""What the exact reports return, in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from feedlake.operators.sql import FLOW_AGGREGATES, deduplicate_by_id_sql
from feedlake.schemas import ACCOUNTS

_SILVER_JOIN = """bank_transactions t
JOIN bank_accounts a USING (accountid)
JOIN bank_customers c USING (customerid)"""

_MONTH_START_EXPR = "date_trunc('month', transactiondatetime)::DATE AS month_start"

ENRICHED_TRANSACTIONS = f"""
SELECT transactionid, transactiondatetime, amount, t.currency AS transactioncurrency, accountid,
       customerid, customersegment, a.branchid, branchname, region, a.accounttypeid,
       typename AS accounttypename, t.employeeid, e.lastname AS employeelastname, jobtitle
FROM {_SILVER_JOIN}
LEFT JOIN bank_branches b ON b.branchid = a.branchid
LEFT JOIN bank_accounttypes y ON y.accounttypeid = a.accounttypeid
LEFT JOIN bank_employees e ON e.employeeid = t.employeeid"""

LOAN_PAYMENT_DETAILS = """
SELECT paymentid, duedate, paymentdate, amountdue, amountpaid, paymentstatus, loanid, branchid,
       loantype, principalamount, interestrate, termmonths, startdate, status AS loanstatus,
       customerid, firstname, lastname, postcode, customersegment, kycstatus
FROM bank_loanpayments JOIN bank_loans USING (loanid) JOIN bank_customers USING (customerid)"""

LOAN_ARREARS = """
WITH instalments AS (
    SELECT loanid, duedate::DATE AS due, amountdue::DECIMAL(38, 2)
               - if(paymentdate::DATE <= DATE '2025-11-30', coalesce(amountpaid, 0), 0) AS short
    FROM (SELECT DISTINCT * FROM bank_loanpayments) WHERE due <= DATE '2025-11-30' AND short > 0)
SELECT loanid, coalesce(sum(short), 0) AS arrears, count(short) AS unpaid_count,
       coalesce(DATE '2025-11-30' - min(due), 0)::INT AS days_past_due,
       CASE WHEN unpaid_count = 0 THEN 'current' WHEN days_past_due <= 30 THEN '0-30'
            WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90'
            ELSE 'over 90' END AS band
FROM (SELECT DISTINCT loanid FROM bank_loans WHERE loanid IS NOT NULL)
LEFT JOIN instalments USING (loanid) GROUP BY loanid"""

MONTHLY_STATEMENTS = f"""
WITH entries AS (
    SELECT *, row_number() OVER (ORDER BY transactiondatetime, transactionid NULLS FIRST, amount,
                                          balanceafter NULLS FIRST) AS place
    FROM (SELECT DISTINCT * FROM bank_transactions)
    WHERE accountid IS NOT NULL AND transactiondatetime IS NOT NULL AND amount IS NOT NULL)
SELECT accountid, {_MONTH_START_EXPR}, {FLOW_AGGREGATES},
       first(balanceafter::DECIMAL(38, 2) - amount ORDER BY place) AS opening_balance,
       last(balanceafter ORDER BY place) AS closing_balance
FROM entries GROUP BY ALL"""

DAILY_BALANCES = """
WITH closings AS (
    SELECT accountid, transactiondatetime::DATE AS day, balanceafter FROM bank_transactions
    WHERE accountid IS NOT NULL AND transactiondatetime IS NOT NULL AND balanceafter IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY accountid, day ORDER BY
        transactiondatetime DESC, transactionid DESC NULLS LAST, balanceafter DESC) = 1),
days AS (
    SELECT accountid,
           unnest(generate_series(DATE '2025-07-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
               AS balance_date
    FROM (SELECT DISTINCT accountid FROM closings))
SELECT days.accountid, balance_date, balanceafter AS closing_balance, day < balance_date AS carried
FROM days ASOF JOIN closings ON closings.accountid = days.accountid AND balance_date >= day"""

ACCRUED_INTEREST = f"""
WITH rates AS (SELECT accounttypeid, max(interestrate) AS interestrate
               FROM bank_accounttypes GROUP BY ALL),
months AS (
    SELECT accountid, date_trunc('month', balance_date)::DATE AS month_start, interestrate,
           count(*)::INT AS day_count, sum(greatest(closing_balance, 0)) AS credit_balance_days
    FROM ({DAILY_BALANCES}) JOIN {deduplicate_by_id_sql(ACCOUNTS)} USING (accountid)
    LEFT JOIN rates USING (accounttypeid)
    WHERE closedate IS NULL OR balance_date <= closedate::DATE GROUP BY ALL),
scaled AS (SELECT *, (credit_balance_days * 100)::HUGEINT
                     * (interestrate::DECIMAL(30, 6) * 1000000)::HUGEINT AS units FROM months)
SELECT * EXCLUDE (units), ((sign(units) * ((abs(units) + 182500000) // 365000000))::DECIMAL(36, 0)
                           * 0.01)::DECIMAL(38, 2) AS interest
FROM scaled"""

DORMANT_ACCOUNTS = f"""
WITH activity AS (
    SELECT accountid, max(transactiondatetime) AS last_transaction FROM bank_transactions
    WHERE transactiondatetime::DATE <= DATE '2025-12-31' GROUP BY ALL)
SELECT accountid, customerid, currentbalance, currency, last_transaction,
       (DATE '2025-12-31' - coalesce(last_transaction, opendate)::DATE)::INT AS idle_days
FROM {deduplicate_by_id_sql(ACCOUNTS)} LEFT JOIN activity USING (accountid)
WHERE closedate IS NULL AND coalesce(idle_days >= 90, true)"""

OVERDRAFT_SPELLS = """
WITH limits AS (
    SELECT accountid, coalesce(max(overdraftlimit), 0) AS overdraft_limit
    FROM bank_accounts LEFT JOIN bank_accounttypes USING (accounttypeid) GROUP BY ALL),
entries AS (
    SELECT *, row_number() OVER ledger AS place, lead(transactiondatetime) OVER ledger AS next_time
    FROM (SELECT DISTINCT accountid, transactiondatetime, transactionid, balanceafter
          FROM bank_transactions)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW ledger AS (
        PARTITION BY accountid ORDER BY transactiondatetime, transactionid, balanceafter)),
beyond AS (
    SELECT *, place - row_number() OVER (PARTITION BY accountid ORDER BY place) AS run
    FROM entries JOIN limits USING (accountid) WHERE balanceafter < -overdraft_limit)
SELECT accountid, (row_number() OVER (PARTITION BY accountid ORDER BY run))::INT AS spell_no,
       overdraft_limit, min(transactiondatetime) AS started,
       last(next_time ORDER BY place) AS ended, count(*) AS entry_count,
       min(balanceafter) AS lowest_balance
FROM beyond GROUP BY accountid, overdraft_limit, run"""

TRANSACTION_VELOCITY = """
SELECT *, count(*) OVER past_day AS count_24h,
       sum(greatest(-amount, 0)) OVER past_day AS money_out_24h
FROM (SELECT DISTINCT accountid, transactiondatetime, transactionid, amount FROM bank_transactions)
WHERE COLUMNS(*) IS NOT NULL
WINDOW past_day AS (PARTITION BY accountid ORDER BY epoch_us(transactiondatetime)
                    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

CUSTOMER_OVERVIEW = """
WITH held AS (SELECT DISTINCT customerid, accountid FROM bank_accounts WHERE accountid IS NOT NULL),
activity AS (
    SELECT customerid, count(*) AS n, min(transactiondatetime) AS first_transaction,
           max(transactiondatetime) AS last_transaction
    FROM held JOIN bank_transactions USING (accountid) GROUP BY ALL)
SELECT customerid,
       (SELECT count(*) FROM held WHERE held.customerid = c.customerid) AS account_count,
       (SELECT count(DISTINCT cardid) FROM held JOIN bank_cards USING (accountid)
        WHERE held.customerid = c.customerid) AS card_count,
       (SELECT count(DISTINCT loanid) FROM bank_loans l WHERE l.customerid = c.customerid)
           AS loan_count,
       coalesce(n, 0) AS transaction_count, first_transaction, last_transaction
FROM (SELECT DISTINCT customerid FROM bank_customers WHERE customerid IS NOT NULL) c
LEFT JOIN activity USING (customerid)"""

SEGMENT_CATEGORY_SPEND = f"""
SELECT *, spend::DOUBLE
           / (sum(spend) OVER (PARTITION BY month_start, currency, customersegment))::DOUBLE
           AS spend_share
FROM (SELECT {_MONTH_START_EXPR}, t.currency, customersegment, merchantcategory, count(*) AS payment_count,
             count(DISTINCT customerid) AS customer_count, sum(-amount) AS spend
      FROM {_SILVER_JOIN}
      WHERE amount < 0 AND transactiondatetime IS NOT NULL AND merchantcategory IS NOT NULL
      GROUP BY ALL)"""

KYC_EXPOSURE = f"""
SELECT customerid, coalesce(nullif(lower(trim(kycstatus, ' ')), ''), 'unknown') AS check_status,
       t.currency, count(DISTINCT accountid) AS account_count, {FLOW_AGGREGATES},
       max(transactiondatetime) AS last_transaction
FROM {_SILVER_JOIN} WHERE check_status <> 'passed' GROUP BY ALL"""

_NORMALIZE_TEMPLATE = (
    "translate({}, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
)

IDENTITY_GROUPS = rf"""
WITH RECURSIVE marks AS (
    SELECT DISTINCT customerid, unnest([1, 2, 3]) AS kind, unnest([
        {_NORMALIZE_TEMPLATE.format("nationalinsurancenumber")}, {_NORMALIZE_TEMPLATE.format("email")},
        regexp_extract(regexp_replace(phone, '\D', '', 'g'), '\d{{10}}$')]) AS mark
    FROM bank_customers WHERE customerid IS NOT NULL),
links AS (
    SELECT DISTINCT a.customerid AS here, b.customerid AS there
    FROM marks a JOIN marks b USING (kind, mark) WHERE mark <> ''),
reached(customerid, here) AS (
    SELECT customerid, customerid FROM marks
    UNION
    SELECT customerid, there FROM reached JOIN links USING (here))
SELECT customerid, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""

BRANCH_FLOWS = f"""
WITH booked AS (
    SELECT {_MONTH_START_EXPR}, t.currency, a.branchid, amount,
           (SELECT max(region) FROM bank_branches b WHERE b.branchid = a.branchid) AS region
    FROM bank_transactions t JOIN bank_accounts a USING (accountid)
    WHERE transactiondatetime IS NOT NULL)
SELECT 'branch' AS grain, month_start, currency, region, branchid, {FLOW_AGGREGATES} FROM booked GROUP BY ALL
UNION ALL SELECT 'region', month_start, currency, region, NULL, {FLOW_AGGREGATES} FROM booked GROUP BY ALL
UNION ALL SELECT 'bank', month_start, currency, NULL, NULL, {FLOW_AGGREGATES} FROM booked GROUP BY ALL"""

TOP_CUSTOMERS = f"""
SELECT branchid, currency, (row_number() OVER (
           PARTITION BY branchid, currency ORDER BY turnover DESC, customerid))::INT AS place,
       customerid, turnover, transaction_count
FROM (SELECT branchid, t.currency, customerid, sum(abs(amount)) AS turnover,
             count(*) AS transaction_count
      FROM {_SILVER_JOIN} WHERE amount IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

EMPLOYEE_HIERARCHY = """
WITH RECURSIVE staff AS (
    SELECT employeeid, max(managerid) AS managerid
    FROM bank_employees WHERE employeeid IS NOT NULL GROUP BY ALL),
chain(employeeid, above) AS (
    SELECT employeeid, employeeid FROM staff
    UNION
    SELECT chain.employeeid, manager.employeeid
    FROM chain JOIN staff here ON here.employeeid = above
    JOIN staff manager ON manager.employeeid = here.managerid),
ends AS (
    SELECT chain.employeeid, above AS top_id, if(managerid IS NULL, 'rooted', 'broken') AS ending
    FROM chain JOIN staff ON staff.employeeid = above
    WHERE managerid IS NULL OR managerid NOT IN (SELECT employeeid FROM staff))
SELECT employeeid, managerid, coalesce(ending, 'cycle') AS outcome, top_id,
       if(top_id IS NULL, NULL,
          (SELECT count(*) - 1 FROM chain WHERE chain.employeeid = staff.employeeid))::INT AS depth,
       (SELECT count(*) - 1 FROM chain WHERE above = staff.employeeid) AS team_size
FROM staff LEFT JOIN ends USING (employeeid)"""
