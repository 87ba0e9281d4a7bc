"""Column type inference from string values.

Each value maps to a bitmask of compatible types. A bitwise AND over the column gives the types
compatible with every value. As with other aggregates, Spark pre-aggregates it before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from feedlake.functions.text import quoted
from feedlake.functions.values import BOOLEAN_PATTERN, parse_timestamp_sql

# Candidate types in order of preference. The last, string, accepts any value.
INFERRED_TYPES: dict[str, DataType] = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "decimal": DecimalType(38, 9),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}

_TYPE_BITS = {name: 1 << index for index, name in enumerate(INFERRED_TYPES)}

# Matches numbers that fit decimal(38,9) exactly. Leading zeros indicate a code, kept as a string.
_NUMBER_REGEX = r"\A[+-]?(?:0|[1-9][0-9]{0,28})(?:\.[0-9]{1,9})?\z"
_BOOLEAN_REGEX = rf"\A{BOOLEAN_PATTERN}\z"


def _type_mask(*type_names: str) -> int:
    return sum(_TYPE_BITS[name] for name in (*type_names, "string"))


def compatible_type_mask(column: str) -> Column:
    """Return a bitmask of compatible types, or null for an empty value, which fits any type."""
    value = quoted(column)
    # Numbers and timestamps start with a sign or digit, so they sort in the range ["+", ":").
    return expr(f"""CASE
        WHEN {value} = '' THEN NULL
        WHEN {value} < '+' OR {value} >= ':' THEN
            if(octet_length({value}) <= length('false') AND {value} RLIKE r'{_BOOLEAN_REGEX}',
               {_type_mask("boolean")}, {_type_mask()})
        WHEN {value} RLIKE r'{_NUMBER_REGEX}' THEN
            if(contains({value}, '.') OR try_cast({value} AS bigint) IS NULL,
               {_type_mask("decimal")}, {_type_mask("bigint", "decimal")})
        WHEN endswith({value}, ' ') OR {parse_timestamp_sql(value)} IS NULL THEN {_type_mask()}
        WHEN length({value}) = length('yyyy-MM-dd') THEN {_type_mask("date", "timestamp")}
        ELSE {_type_mask("timestamp")}
    END""")


def preferred_type(mask_column: str) -> Column:
    """Return the preferred type name in a bitmask column, or ``string`` if there were no values."""
    cases = (
        f"WHEN {quoted(mask_column)} & {bit} > 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 'string' END")


def type_name(data_type: DataType) -> str:
    """Return the display name of an inferred type."""
    return next(
        name for name, inferred in INFERRED_TYPES.items() if inferred == data_type
    )


def common_type(left: DataType, right: DataType) -> DataType:
    """Return the narrowest inferred type that can represent values of both types."""
    if left == right:
        return left
    for narrow, wide in (("bigint", "decimal"), ("date", "timestamp")):
        if {left, right} == {INFERRED_TYPES[narrow], INFERRED_TYPES[wide]}:
            return INFERRED_TYPES[wide]
    return INFERRED_TYPES["string"]
