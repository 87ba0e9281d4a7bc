"""What the load steps return, stated independently in DuckDB SQL. The tests compare the two.

The statements read the tables of a data folder as views named after their files. The common
table expressions at the top are shared with the other packages' statements.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

from feedlake.schemas import ACCOUNTS, BANK_TABLES, CUSTOMERS, LOANS, TableSpec

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"[+-]((0\d|1[0-7]):[0-5]\d|18:00)"
_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def cast_sql(text: str, data_type: DataType) -> str:
    """The SQL that reads a field as a declared type."""
    bare = f"trim({text}, ' ')"
    target = data_type.simpleString()
    if isinstance(data_type, IntegralType):
        return rf"if(regexp_full_match({bare}, '[+-]?\d+'), try_cast({bare} AS {target}), NULL)"
    if isinstance(data_type, DecimalType):
        form = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
        return f"if(regexp_full_match({bare}, '{form}'), try_cast({bare} AS {target}), NULL)"
    if isinstance(data_type, TimestampNTZType):
        return f"""if(
            regexp_full_match({bare}, '{_DATE_PATTERN}({_TIME_PATTERN}(Z|{_UTC_OFFSET_PATTERN})?)?') AND {bare} >= '0001',
            try_cast(regexp_extract({bare}, '{_DATE_PATTERN}({_TIME_PATTERN})?') AS TIMESTAMP) - to_minutes(
                if(regexp_matches({bare}, '{_UTC_OFFSET_PATTERN}$'),
                   if({bare}[-6] = '-', -1, 1)
                   * (try_cast({bare}[-5:-4] AS INT) * 60 + try_cast({bare}[-2:] AS INT)), 0)),
            NULL)"""
    return f"if({bare} = '', NULL, {text})"


def typed_rows_sql(table: TableSpec) -> str:
    """A subquery over :data:`TYPED_READING`: a table's typed rows with file and line."""
    columns = ", ".join(
        f"{cast_sql(f'fields[{place}]', field.dataType)} AS {field.name}"
        for place, field in enumerate(table.schema, start=1)
    )
    return f"""(SELECT feed_date, file_name, line_no, {columns}
        FROM typed_rows WHERE table_name = '{table.name}')"""


def inferred_type_sql(value: str) -> str:
    """The aggregate that names the first type which all non-empty values fit."""
    number = rf"regexp_full_match({value}, '[+-]?(0|[1-9]\d{{0,28}})(\.\d{{1,9}})?')"
    moment = f"{value} = trim({value}, ' ') AND {cast_sql(value, TimestampNTZType())} IS NOT NULL"
    tests = {
        "boolean": f"lower({value}) IN ('true', 'false')",
        "bigint": f"{number} AND {cast_sql(value, LongType())} IS NOT NULL",
        "decimal": number,
        "date": f"{moment} AND length({value}) = 10",
        "timestamp": moment,
    }
    cases = " ".join(
        f"WHEN bool_and({test}) FILTER ({value} <> '') THEN '{name}'"
        for name, test in tests.items()
    )
    return f"CASE {cases} ELSE 'string' END"


def descending_order_sql(table: TableSpec) -> str:
    """The sort order that puts a table's greatest row first, with nulls lowest."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in table.columns)


def deduplicate_by_id_sql(table: TableSpec) -> str:
    """A subquery: the greatest stored row of each non-null id."""
    return f"""(
    SELECT * FROM bank_{table.name} WHERE {table.key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY {descending_order_sql(table)}) = 1)"""


FLOW_AGGREGATES = """count(*) AS transaction_count,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS money_in,
    coalesce(sum(-amount) FILTER (amount < 0), 0) AS money_out"""

_DECLARED_TABLE_VALUES = ", ".join(
    f"('{t.section}', '{t.name}', {t.columns})" for t in BANK_TABLES
)

FILE_LINES_CTES = f"""
declared(section_name, table_name, names) AS (VALUES {_DECLARED_TABLE_VALUES}),
file_lines AS (
    SELECT feed_date, file_name, line_no,
           row_number() OVER (PARTITION BY feed_date, file_name ORDER BY line_no) AS place,
           if(place = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS whole,
           rtrim(whole, chr(13)) AS text
    FROM feed_lines)"""

_TYPED_CTES = r"""
typed_marked AS (
    SELECT *, max(line_no) FILTER (starts_with(text, 'HDR|')) OVER (
               PARTITION BY feed_date, file_name ORDER BY line_no) AS section_line,
           CASE WHEN starts_with(text, 'HDR|') THEN 'marker'
                WHEN trim(text, ' ') = '' THEN 'blank'
                WHEN starts_with(text, 'FTR|') THEN 'footer' END AS control
    FROM file_lines),
typed_sections AS (
    SELECT feed_date, file_name, line_no AS section_line, text[5:] AS section_name,
           line_no = max(line_no) OVER (PARTITION BY feed_date, file_name, text) AS is_last
    FROM file_lines WHERE starts_with(text, 'HDR|')),
typed_lines AS MATERIALIZED (
    SELECT *, CASE WHEN control IS NOT NULL THEN control
                   WHEN section_line IS NULL THEN 'outside'
                   WHEN line_no = min(line_no) OVER (
                       PARTITION BY feed_date, file_name, section_line, control) THEN 'header'
                   ELSE 'row' END AS line_role
    FROM typed_marked
    LEFT JOIN typed_sections USING (feed_date, file_name, section_line)
    LEFT JOIN declared USING (section_name)),
typed_rows AS MATERIALIZED (
    SELECT feed_date, file_name, line_no, table_name, text,
           [if(regexp_full_match(field, '(?s)".*"'), field[2:-2], field)
            FOR field IN regexp_extract_all(
                text || '|', '("[^"]*(?:"[^"|]*"[^"]*)*"|[^|]*)\|', 1)] AS fields
    FROM typed_lines WHERE line_role = 'row' AND is_last AND table_name IS NOT NULL)"""

_RAW_CTES = rf"""
raw_marked AS (
    SELECT feed_date, file_name, line_no,
           regexp_replace(text, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS line_text,
           CASE WHEN regexp_full_match(line_text, 'HDR\|\w+') THEN 'marker'
                WHEN line_text = '' THEN 'blank'
                WHEN starts_with(line_text, 'FTR|') THEN 'footer' END AS control,
           max(if(control = 'marker', line_no, NULL)) OVER (
               PARTITION BY feed_date, file_name ORDER BY line_no) AS section_line
    FROM file_lines),
raw_sections AS (
    SELECT feed_date, file_name, section_line,
           lower(arg_min(line_text, line_no)[5:]) AS section_name,
           min(line_no) FILTER (control IS NULL) AS header_line,
           arg_min(line_text, line_no) FILTER (control IS NULL) AS header,
           min(line_no) FILTER (control = 'footer') AS footer_line
    FROM raw_marked WHERE section_line IS NOT NULL GROUP BY ALL),
raw_lines AS MATERIALIZED (
    SELECT *, CASE WHEN control IS NOT NULL THEN control
                   WHEN section_line IS NULL OR line_no > footer_line THEN 'outside'
                   WHEN line_no = header_line THEN 'header'
                   ELSE 'row' END AS line_role
    FROM raw_marked LEFT JOIN raw_sections USING (feed_date, file_name, section_line)),
raw_rows AS (
    SELECT feed_date, file_name, line_no, section_name AS table_name, header, line_text
    FROM raw_lines WHERE line_role = 'row'),
raw_pairs AS MATERIALIZED (
    SELECT * FROM (
        SELECT feed_date, file_name, line_no, table_name,
               unnest(string_split(header, '|')) AS column_name,
               unnest(string_split(line_text, '|')) AS field_value,
               generate_subscripts(string_split(header, '|'), 1) AS place
        FROM raw_rows)
    WHERE column_name IS NOT NULL AND field_value IS NOT NULL),
raw_values AS MATERIALIZED (
    SELECT feed_date, file_name, line_no, table_name, column_name,
           arg_max(field_value, place) AS field_value
    FROM raw_pairs GROUP BY ALL)"""

WITH_TYPED_CTES = f"WITH {FILE_LINES_CTES}, {_TYPED_CTES}"
WITH_RAW_CTES = f"WITH {FILE_LINES_CTES}, {_RAW_CTES}"
WITH_ALL_CTES = f"WITH {FILE_LINES_CTES}, {_TYPED_CTES}, {_RAW_CTES}"

NUMBERED_LINES = f"""WITH {FILE_LINES_CTES}
SELECT feed_date, file_name, place AS line_no, whole AS line_text FROM file_lines"""

STRIPPED_LINES = f"""{WITH_RAW_CTES}
SELECT feed_date, file_name, line_no, line_text FROM raw_lines WHERE line_text <> ''"""

RAW_LINE_ROLES = f"""{WITH_RAW_CTES}
SELECT feed_date, file_name, line_no, section_line, section_name, line_role FROM raw_lines"""

LINES_INSIDE_SECTIONS = f"""{WITH_RAW_CTES}
SELECT feed_date, file_name, line_no, section_name, line_text
FROM raw_lines WHERE line_role IN ('header', 'row')"""

ROWS_WITH_HEADERS = f"{WITH_RAW_CTES} SELECT * FROM raw_rows"

DECLARED_SECTION_ROWS = f"""{WITH_TYPED_CTES}
SELECT feed_date, file_name, line_no, section_line, table_name
FROM typed_lines WHERE line_role = 'row' AND table_name IS NOT NULL"""

LAST_SECTION_ROWS = f"""{WITH_TYPED_CTES}
SELECT feed_date, file_name, line_no, table_name, text AS line_text FROM typed_rows"""

ROWS_PER_TABLE = f"""{WITH_TYPED_CTES}
SELECT table_name, count(*) AS row_count FROM typed_rows GROUP BY ALL"""

TABLES_PER_DELIVERY = (
    f"{WITH_TYPED_CTES} SELECT DISTINCT feed_date, table_name FROM typed_rows"
)

SPLIT_FIELDS = f"""{WITH_TYPED_CTES}
SELECT feed_date, file_name, line_no, (generate_subscripts(fields, 1) - 1)::INT AS place,
       unnest(fields) AS raw_value
FROM typed_rows"""


def _text_columns_sql(table: TableSpec, template: str) -> str:
    columns = ", ".join(
        f"{template.format(field=f'fields[{place}]')} AS {name}"
        for place, name in enumerate(table.columns, start=1)
    )
    return f"""{WITH_TYPED_CTES} SELECT feed_date, file_name, line_no, {columns}
        FROM typed_rows WHERE table_name = '{table.name}'"""


ACCOUNT_TEXTS = _text_columns_sql(ACCOUNTS, "{field}")
FILLED_CUSTOMER_TEXTS = _text_columns_sql(CUSTOMERS, cast_sql("{field}", StringType()))


def _parsed_fields_sql(family: type[DataType]) -> str:
    return WITH_TYPED_CTES + " UNION ALL ".join(
        f"""
        SELECT feed_date, file_name, line_no, table_name, '{field.name}' AS column_name,
               fields[{place}] AS raw_value, {cast_sql("raw_value", field.dataType)} AS value
        FROM typed_rows WHERE table_name = '{table.name}' AND len(fields) >= {place}"""
        for table in BANK_TABLES
        for place, field in enumerate(table.schema, start=1)
        if isinstance(field.dataType, family)
    )


INTEGER_FIELDS = _parsed_fields_sql(IntegralType)
DECIMAL_FIELDS = _parsed_fields_sql(DecimalType)
TIME_FIELDS = _parsed_fields_sql(TimestampNTZType)
TEXT_FIELDS = _parsed_fields_sql(StringType)

TYPED_LOANS = f"{WITH_TYPED_CTES} SELECT * FROM {typed_rows_sql(LOANS)}"

NAMED_VALUES = f"{WITH_RAW_CTES} SELECT * FROM raw_values"

INFERRED_TYPES = f"""{WITH_RAW_CTES}
SELECT table_name, column_name, count(*) FILTER (field_value <> '') AS value_count,
       {inferred_type_sql("field_value")} AS data_type
FROM raw_values GROUP BY table_name, column_name"""


def _text_columns_by_name_sql(table: TableSpec) -> str:
    columns = ", ".join(
        f"arg_max(field_value, place) FILTER (lower(column_name) = '{name}') AS {name}"
        for name in table.columns
    )
    return f"""SELECT feed_date, file_name, line_no, {columns}
        FROM raw_pairs WHERE table_name = '{table.name}' GROUP BY ALL"""


ACCOUNT_TEXTS_BY_NAME = f"{WITH_RAW_CTES} {_text_columns_by_name_sql(ACCOUNTS)}"

_CUSTOMER_VALUES = ", ".join(
    f"{cast_sql(field.name, field.dataType)} AS {field.name}"
    for field in CUSTOMERS.schema
)
CUSTOMERS_BY_NAME = f"""{WITH_RAW_CTES}
SELECT feed_date, file_name, line_no, {_CUSTOMER_VALUES} FROM ({_text_columns_by_name_sql(CUSTOMERS)})"""

STORED_TRANSACTIONS = "SELECT * FROM bank_transactions"

TRANSACTIONS_WITH_ACCOUNTS = """
SELECT t.* RENAME (currency AS transactioncurrency),
       a.* EXCLUDE (accountid) RENAME (
           status AS accountstatus, currentbalance AS accountcurrentbalance,
           currency AS accountcurrency)
FROM bank_transactions t JOIN bank_accounts a ON a.accountid = t.accountid"""

ACCOUNTS_WITH_CUSTOMERS = (
    "SELECT * FROM bank_accounts JOIN bank_customers USING (customerid)"
)
