"""Entry points that run the reports against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlake.reports import accounts, branches, customers, details, estimates, loans
from feedlake.sources.dataset import Dataset

_SILVER_INPUTS = ("transactions", "accounts", "customers")


def transaction_details_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver rows enriched with branch, account type and employee names."""
    data = Dataset(spark, data_dir)
    tables = data.stored(*_SILVER_INPUTS, "branches", "accounttypes", "employees")
    return data.publish(
        details.enriched_transactions(*tables), "transaction_details_enriched"
    )


def loan_payment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each loan instalment joined to its loan and borrower."""
    data = Dataset(spark, data_dir)
    tables = data.stored("loanpayments", "loans", "customers")
    return data.publish(details.loan_payment_details(*tables), "loan_payment_details")


def loan_arrears(
    spark: SparkSession, data_dir: str, report_date: date = date(2025, 11, 30)
) -> DataFrame:
    """Return each loan's arrears and days past due as of the report date."""
    tables = Dataset(spark, data_dir).stored("loans", "loanpayments")
    return loans.loan_arrears(*tables, report_date)


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's monthly totals with opening and closing balances."""
    data = Dataset(spark, data_dir)
    statements = accounts.monthly_statements(data.table("transactions"))
    return data.publish(statements, "account_monthly_statements")


def account_daily_balances(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 7, 1),
    end: date = date(2025, 12, 31),
) -> DataFrame:
    """Write every account's closing balance for each day of the period."""
    data = Dataset(spark, data_dir)
    balances = accounts.daily_balances(data.table("transactions"), start, end)
    return data.publish(balances, "account_daily_balances")


def account_interest_accrual(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 7, 1),
    end: date = date(2025, 12, 31),
) -> DataFrame:
    """Write each account's credit interest for every month of the period."""
    data = Dataset(spark, data_dir)
    tables = data.stored("transactions", "accounts", "accounttypes")
    return data.publish(
        accounts.accrued_interest(*tables, start, end), "account_interest_accrual"
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, report_date: date = date(2025, 12, 31)
) -> DataFrame:
    """Return open accounts with no transactions in the 90 days up to the report date."""
    tables = Dataset(spark, data_dir).stored("accounts", "transactions")
    return accounts.dormant_accounts(*tables, report_date)


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which an account exceeded its account type's overdraft limit."""
    tables = Dataset(spark, data_dir).stored("transactions", "accounts", "accounttypes")
    return accounts.overdraft_periods(*tables)


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's rolling 24-hour count and outflow."""
    return accounts.transaction_velocity(Dataset(spark, data_dir).table("transactions"))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per customer with their accounts, cards, loans and activity."""
    data = Dataset(spark, data_dir)
    tables = data.stored("customers", "accounts", "cards", "loans", "transactions")
    return data.publish(customers.customer_overview(*tables), "customer_overview")


def segment_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer segment's monthly card spending by merchant category."""
    return customers.segment_category_spend(
        *Dataset(spark, data_dir).stored(*_SILVER_INPUTS)
    )


def kyc_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash flow totals for transacting customers who have not passed KYC."""
    return customers.kyc_exposure(*Dataset(spark, data_dir).stored(*_SILVER_INPUTS))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs of the same person by shared National Insurance number, email or phone."""
    return customers.identity_groups(Dataset(spark, data_dir).table("customers"))


def branch_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly inflows and outflows at branch, region and bank level."""
    tables = Dataset(spark, data_dir).stored("transactions", "accounts", "branches")
    return branches.flow_rollup(*tables)


def top_customers_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by turnover for each branch and currency."""
    return branches.top_customers(*Dataset(spark, data_dir).stored(*_SILVER_INPUTS))


def employee_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top manager, depth and team size, flagging broken or cyclic chains."""
    return branches.employee_hierarchy(Dataset(spark, data_dir).table("employees"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct transacting customers per month, by channel and overall."""
    return estimates.active_customers(
        *Dataset(spark, data_dir).stored("transactions", "accounts")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction size percentiles by channel and currency, to set alert thresholds."""
    return estimates.amount_quantiles(Dataset(spark, data_dir).table("transactions"))


def approx_frequent_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payees that receive at least 0.1% of outgoing payments, with estimated counts."""
    return estimates.frequent_payees(Dataset(spark, data_dir).table("transactions"))
