"""Table definitions that map feed sections to typed tables and their schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
TIME = TimestampNTZType()
DATE = DateType()

#: The columns that identify a feed file. All files with the same date form a *delivery*.
FILE_KEY = ("feed_date", "file_name")

#: The columns that identify a feed line and define the line order across files.
LINE_KEY = (*FILE_KEY, "line_no")

#: The columns that order daily extract rows from oldest to latest.
EXTRACT_ORDER = ("feed_date", "update_no")


@dataclass(frozen=True)
class TableSpec:
    """A table that arrives in sections marked ``HDR|<section>`` and is stored as ``name``."""

    section: str
    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        """The primary key column. The source does not enforce the constraint."""
        return self.columns[0]


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given nullable columns appended."""
    return StructType([*schema, *(StructField(*column) for column in columns.items())])


def declare(section: str, /, **columns: DataType) -> TableSpec:
    """Declare a table named after its section, with nullable columns in feed order."""
    return TableSpec(section, section.lower(), extend_schema(StructType(), **columns))


# The bank's ten tables, each with its section name and its columns in feed order.
BRANCHES = declare(
    "BRANCHES",
    branchid=ID,
    branchname=TEXT,
    town=TEXT,
    county=TEXT,
    region=TEXT,
    sortcodeprefix=TEXT,
    opendate=TIME,
)
EMPLOYEES = declare(
    "EMPLOYEES",
    employeeid=ID,
    branchid=ID,
    firstname=TEXT,
    lastname=TEXT,
    jobtitle=TEXT,
    hiredate=TIME,
    managerid=ID,
)
CUSTOMERS = declare(
    "CUSTOMERS",
    customerid=ID,
    firstname=TEXT,
    lastname=TEXT,
    dateofbirth=TIME,
    nationalinsurancenumber=TEXT,
    email=TEXT,
    phone=TEXT,
    addressline1=TEXT,
    town=TEXT,
    county=TEXT,
    postcode=TEXT,
    customersegment=TEXT,
    kycstatus=TEXT,
    createddate=TIME,
)
ACCOUNT_TYPES = declare(
    "ACCOUNTTYPES",
    accounttypeid=ID,
    typename=TEXT,
    interestrate=DecimalType(18, 6),
    minbalance=MONEY,
    overdraftlimit=MONEY,
)
ACCOUNTS = declare(
    "ACCOUNTS",
    accountid=ID,
    customerid=ID,
    branchid=ID,
    accounttypeid=ID,
    sortcode=TEXT,
    accountnumber=TEXT,
    opendate=TIME,
    closedate=TIME,
    status=TEXT,
    currentbalance=MONEY,
    currency=TEXT,
)
CARDS = declare(
    "CARDS",
    cardid=ID,
    accountid=ID,
    cardnumbermasked=TEXT,
    cardtype=TEXT,
    issuedate=TIME,
    expirydate=TIME,
    status=TEXT,
)
TRANSACTION_TYPES = declare(
    "TRANSACTIONTYPES", transactiontypeid=ID, typename=TEXT, category=TEXT
)
TRANSACTIONS = declare(
    "TRANSACTIONS",
    transactionid=ID,
    accountid=ID,
    transactiontypeid=ID,
    transactiondatetime=TIME,
    amount=MONEY,
    currency=TEXT,
    channel=TEXT,
    merchantcategory=TEXT,
    description=TEXT,
    balanceafter=MONEY,
    employeeid=ID,
)
LOANS = declare(
    "LOANS",
    loanid=ID,
    customerid=ID,
    branchid=ID,
    loantype=TEXT,
    principalamount=MONEY,
    interestrate=DecimalType(18, 3),
    termmonths=IntegerType(),
    startdate=TIME,
    status=TEXT,
)
LOAN_PAYMENTS = declare(
    "LOANPAYMENTS",
    paymentid=ID,
    loanid=ID,
    duedate=TIME,
    paymentdate=TIME,
    amountdue=MONEY,
    amountpaid=MONEY,
    paymentstatus=TEXT,
)

BANK_TABLES = (
    BRANCHES,
    EMPLOYEES,
    CUSTOMERS,
    ACCOUNT_TYPES,
    ACCOUNTS,
    CARDS,
    TRANSACTION_TYPES,
    TRANSACTIONS,
    LOANS,
    LOAN_PAYMENTS,
)

#: The tables in the stored bank dataset. Transaction types are defined only in the feed.
STORED_TABLES = tuple(table for table in BANK_TABLES if table is not TRANSACTION_TYPES)

SILVER_INPUTS = (TRANSACTIONS, ACCOUNTS, CUSTOMERS)

#: Each table's foreign key columns, mapped to the stored tables they reference.
FOREIGN_KEYS = {
    "transactions": {"accountid": "accounts", "employeeid": "employees"},
    "accounts": {
        "customerid": "customers",
        "branchid": "branches",
        "accounttypeid": "accounttypes",
    },
    "cards": {"accountid": "accounts"},
    "loans": {"customerid": "customers", "branchid": "branches"},
    "loanpayments": {"loanid": "loans"},
    "employees": {"branchid": "branches", "managerid": "employees"},
}


def get_table_spec(
    section: str, tables: Iterable[TableSpec] = BANK_TABLES
) -> TableSpec:
    """Return the table spec for a section name, which must match exactly."""
    specs_by_section = {table.section: table for table in tables}
    if section not in specs_by_section:
        raise ValueError(
            f"Section {section!r} is not declared; choose from {sorted(specs_by_section)}"
        )
    return specs_by_section[section]
