"""Parse raw feed strings into typed values.

Spark's casts are too lenient for a bank feed: they accept ``2020`` as a date and ignore a
trailing tab. Each parser validates the format of the string before casting. A string that is
malformed or does not fit the target type yields null. Results depend on neither the session's
ANSI mode nor its time zone.

The parsers take and return Spark SQL expressions. A load converts about a hundred columns, and a
SQL string reaches the JVM in one call, whereas a ``Column`` tree needs one call per node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from feedlake.functions.text import quoted

BOOLEAN_PATTERN = "(?i:true|false)"
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
UTC_OFFSET_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"

_SCIENTIFIC_PATTERN = DECIMAL_PATTERN + "[eE][+-]?0*[0-9]{1,4}"
# Numbers that are zero at any scale, but whose exponent makes Spark's cast return null or fail.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"[+-]?0+(?:\.0+)?[eE][+-]?[0-9]+|{DECIMAL_PATTERN}[eE]-0*[1-9][0-9]{{4,}}"
)


def parse_value(column: str, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for blank or invalid values."""
    expr = quoted(column)
    target_type = data_type.simpleString()
    match data_type:
        case StringType():
            return F.expr(parse_string_sql(expr))
        case IntegralType():
            return F.expr(parse_integer_sql(expr, target_type))
        case DecimalType():
            return F.expr(parse_decimal_sql(expr, target_type))
        case TimestampNTZType():
            return F.expr(parse_timestamp_sql(expr))
        case DateType():
            return F.expr(_cast_if_matches_sql(expr, DATE_PATTERN, target_type))
        case BooleanType():
            return F.expr(_cast_if_matches_sql(expr, BOOLEAN_PATTERN, target_type))
    raise TypeError(f"A feed column cannot be declared as {target_type}")


def parse_string_sql(expr: str) -> str:
    """Convert blank strings to null. Other strings keep their padding and leading zeros."""
    return f"CASE WHEN trim({expr}) <> '' THEN {expr} END"


def parse_integer_sql(expr: str, target_type: str) -> str:
    """Parse digits with an optional sign. ``1.5`` yields null instead of truncating to 1."""
    return _cast_if_matches_sql(expr, INTEGER_PATTERN, target_type)


def parse_decimal_sql(expr: str, target_type: str) -> str:
    """Parse a number with an optional fraction and exponent, rounding half away from zero."""
    return f"""CASE
        WHEN {_matches_pattern_sql(expr, DECIMAL_PATTERN)} THEN try_cast({expr} AS {target_type})
        WHEN {_matches_pattern_sql(expr, _ZERO_OR_UNDERFLOW_PATTERN)} THEN cast(0 AS {target_type})
        WHEN {_matches_pattern_sql(expr, _SCIENTIFIC_PATTERN)} THEN try_cast({expr} AS {target_type})
    END"""


def parse_timestamp_sql(expr: str) -> str:
    """Parse a valid date with an optional time and offset as UTC. Time defaults to midnight."""
    epoch_micros = f"unix_micros(try_cast({expr} AS timestamp_ltz))"
    return f"""CASE
        WHEN {_matches_pattern_sql(expr, f"{DATE_PATTERN}(?:{TIME_OF_DAY_PATTERN})?")}
            THEN try_cast({expr} AS timestamp_ntz)
        WHEN {_matches_pattern_sql(expr, DATE_PATTERN + TIME_OF_DAY_PATTERN + UTC_OFFSET_PATTERN)}
            THEN timestampadd(MICROSECOND, {epoch_micros}, TIMESTAMP_NTZ '1970-01-01')
    END"""


def _matches_pattern_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A *(?:{pattern}) *\z'"


def _cast_if_matches_sql(expr: str, pattern: str, target_type: str) -> str:
    return f"CASE WHEN {_matches_pattern_sql(expr, pattern)} THEN try_cast({expr} AS {target_type}) END"
