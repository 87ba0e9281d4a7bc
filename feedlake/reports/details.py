"""Denormalized detail tables. As in the silver table, duplicate join keys fan out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlake.operators.details import join_account_customers, join_transaction_accounts
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import materialize
from feedlake.schemas import LOAN_PAYMENTS, LOANS

_ENRICHED_COLUMNS = (
    "transactionid",
    "transactiondatetime",
    "amount",
    "transactioncurrency",
    "accountid",
    "customerid",
    "customersegment",
    "branchid",
    "branchname",
    "region",
    "accounttypeid",
    "accounttypename",
    "employeeid",
    "employeelastname",
    "jobtitle",
)
_BORROWER_COLUMNS = (
    "customerid",
    "firstname",
    "lastname",
    "postcode",
    "customersegment",
    "kycstatus",
)


def enriched_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    account_types: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Enrich the silver rows with branch, account type and employee names, where available.

    Account-level lookups are joined first and materialized so that the size of the result is known.
    """
    branch_names = branches.select("branchid", "branchname", "region")
    type_names = account_types.selectExpr(
        "accounttypeid", "typename AS accounttypename"
    )
    staff_names = employees.selectExpr(
        "employeeid", "lastname AS employeelastname", "jobtitle"
    )

    account_dim = accounts.select(
        "accountid", "customerid", "branchid", "accounttypeid"
    )
    account_dim = join_account_customers(
        account_dim, customers.select("customerid", "customersegment")
    )
    for lookup, key in ((branch_names, "branchid"), (type_names, "accounttypeid")):
        account_dim = skew_join(
            account_dim, lookup, key, "left", keys_like=accounts, spread_right=True
        )

    details = join_transaction_accounts(transactions, materialize(account_dim))
    return skew_join(
        details,
        staff_names,
        "employeeid",
        "left",
        keys_like=transactions,
        spread_right=True,
    ).select(*_ENRICHED_COLUMNS)


def loan_payment_details(
    payments: DataFrame, loans: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each instalment to its loan and borrower, dropping rows with null or unmatched keys."""
    terms = loans.select(LOANS.columns).withColumnRenamed("status", "loanstatus")
    borrowers = customers.select(*_BORROWER_COLUMNS)
    loan_dim = materialize(
        skew_join(terms, borrowers, "customerid", right_like=borrowers)
    )
    instalments = payments.select(LOAN_PAYMENTS.columns)
    return skew_join(instalments, loan_dim, "loanid", right_like=loan_dim).select(
        *[name for name in LOAN_PAYMENTS.columns if name != "loanid"],
        *[name for name in terms.columns if name != "customerid"],
        *_BORROWER_COLUMNS,
    )
