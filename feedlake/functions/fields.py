"""Feed line syntax: marker and footer prefixes, and splitting rows into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when

MARKER = "HDR|"
FOOTER = "FTR|"

# Matches the content of a quoted field. It may contain pipes only if any embedded quotes come in
# pairs that enclose no pipe. Text without pipes is always valid.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]*+(?:"[^"|]*+"[^"]*+)*+|[^|]*)'

# Matches a field and its trailing pipe. The only group captures the value without enclosing quotes.
_FIELD_PATTERN = rf'(?:"(?={_QUOTED_CONTENT_PATTERN}"\|))?((?<="){_QUOTED_CONTENT_PATTERN}(?="\|)|[^|]*+)"?\|'


def split_plain(line: Column | str) -> Column:
    """Split a line on every pipe, treating quotes as literal characters."""
    return split(line, r"\|")


def split_delimited(line: Column) -> Column:
    """Split a pipe-delimited line, allowing pipes inside double-quoted fields.

    Enclosing quotes are stripped from the value. Any other quote is literal, so an inch
    mark or an unclosed quote cannot consume the following fields.
    """
    parsed_fields = regexp_extract_all(concat(line, lit("|")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), parsed_fields).otherwise(split_plain(line))
