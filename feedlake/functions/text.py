"""Whitespace and case handling as defined by the feed format, plus column name helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    rtrim,
    substr,
    substring,
    translate,
    trim,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# All Unicode whitespace characters; the last one is the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only spaces. Tabs and no-break spaces are not blank."""
    return trim(text) == ""


def strip_carriage_returns(line: Column) -> Column:
    """Strip the trailing carriage returns left by CRLF line endings."""
    return when(line.endswith("\r"), rtrim(line, lit("\r"))).otherwise(line)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    # Trimming decodes the entire string, so skip it when both ends are visible ASCII.
    boundary_bytes = (
        substring(text.cast("binary"), position, 1) for position in (1, -1)
    )
    first_is_visible, last_is_visible = (
        byte.between(b"!", b"~") for byte in boundary_bytes
    )
    return when(first_is_visible & last_is_visible, text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def strip_byte_order_mark(line: Column) -> Column:
    """The line without one leading byte-order mark."""
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_code(text: Column | str) -> Column:
    """Trim and lowercase a status or category code, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any of the DataFrames' columns."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
