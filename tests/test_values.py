"""Tests for delimited line splitting, value parsing, and column type inference."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, BooleanType, IntegerType

from feedlake.functions.constants import inline_table
from feedlake.functions.fields import split_delimited
from feedlake.functions.text import WHITE_SPACE, strip_white_space
from feedlake.functions.values import parse_value
from feedlake.operators.records import infer_column_types
from feedlake.schemas import DATE, ID, MONEY, TEXT, TIME
from feedlake.session import session_settings

PARSE_CASES = {
    ID: {
        "007": 7,
        " +7 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.5": None,
        "1e3": None,
        "7\t": None,
        "7\n": None,
        "٧": None,
        "": None,
    },
    IntegerType(): {"2147483647": 2**31 - 1, "3000000000": None},
    MONEY: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " 1e3 ": Decimal(1000),
        "125E-2": Decimal("1.25"),
        "1e-99999999999": Decimal(0),
        "0e99999999999": Decimal(0),
        "1e99999999999": None,
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "1,000.5": None,
        ".5": None,
        "NaN": None,
    },
    TIME: {
        "1949-02-03": datetime(1949, 2, 3),
        " 2025-03-09 02:30:00.25 ": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        "2020-01-02T03:04:05+02:00": datetime(2020, 1, 2, 1, 4, 5),
        "2025-11-02T06:30:00Z": datetime(2025, 11, 2, 6, 30),
        "2021-02-30": None,
        "2020": None,
        "2020-1-2": None,
        "2020-01-02 03:04": None,
        "2020-01-02 24:00:00": None,
        "today": None,
    },
    DATE: {"2024-02-29": date(2024, 2, 29), "2024-02-29 00:00:00": None},
    BooleanType(): {"TRUE": True, "false": False, "1": None, "yes": None},
    TEXT: {"007": "007", " a ": " a ", "\t": "\t", "  ": None, "": None},
}

SPLIT_CASES = {
    "a|b||": ["a", "b", "", ""],
    '1|"a|b"|2': ["1", "a|b", "2"],
    '""|"|"': ["", "|"],
    '12" pan|3" lid': ['12" pan', '3" lid'],
    'The "Old Mill", 4|x': ['The "Old Mill", 4', "x"],
    '"Old Mill" 4|x': ['"Old Mill" 4', "x"],
    '"never closed|x': ['"never closed', "x"],
    '"|x': ['"', "x"],
    "back\\|slash": ["back\\", "slash"],
}

TYPE_INFERENCE_CASES = {
    ("true", "FALSE", ""): "boolean",
    ("0", "1", "-12", "+4"): "bigint",
    ("1", "2.50"): "decimal",
    ("9223372036854775808", "9" * 29, "0.123456789"): "decimal",
    ("2025-01-31", ""): "date",
    ("2025-01-31", "2025-01-31T10:00:00+02:00"): "timestamp",
    ("1", "007"): "string",
    ("1", " 2"): "string",
    ("2025-01-31 ",): "string",
    ("1e3",): "string",
    ("0.1234567891",): "string",
    ("9" * 30,): "string",
    ("2025-02-30",): "string",
    ("1", "true"): "string",
    ("", ""): "string",
}


def evaluate_expression(spark, texts, expression):
    df = inline_table(spark, [[text] for text in texts], "text string")
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize(
    ("ansi", "zone"), [("true", "UTC"), ("false", "America/New_York")]
)
@pytest.mark.parametrize(
    "data_type", PARSE_CASES, ids=lambda dtype: dtype.simpleString()
)
def test_parse_value_is_independent_of_ansi_mode_and_time_zone(
    spark, data_type, ansi, zone
):
    expected = PARSE_CASES[data_type]
    spark_conf = {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone}
    with session_settings(spark, spark_conf):
        assert (
            evaluate_expression(spark, expected, parse_value("text", data_type))
            == expected
        )


def test_parse_value_rejects_unsupported_type():
    with pytest.raises(TypeError, match="binary"):
        parse_value("text", BinaryType())


def test_split_delimited_preserves_pipes_only_in_fully_quoted_fields(spark):
    assert (
        evaluate_expression(spark, SPLIT_CASES, split_delimited(col("text")))
        == SPLIT_CASES
    )


def test_split_delimited_preserves_very_long_quoted_field(spark):
    value = 'a|b "c" ' * 20_000
    line = f'1|"{value}"|2'
    assert evaluate_expression(spark, [line], split_delimited(col("text"))) == {
        line: ["1", value, "2"]
    }


def test_all_unicode_white_space_is_stripped(spark):
    texts = [
        "",
        "é",
        "a b",
        "\N{ZERO WIDTH SPACE}a",
        *(f"{s}a{s}b{s}" for s in WHITE_SPACE),
    ]
    assert evaluate_expression(spark, texts, strip_white_space(col("text"))) == {
        t: t.strip() for t in texts
    }


def test_infer_column_types_selects_first_type_matching_all_values(spark):
    rows = [
        (repr(values), "c", value)
        for values in TYPE_INFERENCE_CASES
        for value in values
    ]
    df = inline_table(spark, rows, "table_name string, header string, line_text string")
    inferred = dict(infer_column_types(df).select("table_name", "data_type").collect())
    assert inferred == {
        repr(values): name for values, name in TYPE_INFERENCE_CASES.items()
    }
