"""Tests for edge cases where typed and raw parsing differ, using synthetic feeds."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from feedlake.operators.conform import conform_to_schema
from feedlake.operators.records import explode_named_values
from feedlake.operators.sections import raw_rows, typed_rows
from feedlake.schemas import ID, LINE_KEY, TEXT, declare
from feedlake.sources.feeds import read_feed
from tests.helpers import write_feed

TABLE = declare("T", id=ID, v=TEXT)
H, F = "HDR|T / id|v", "FTR|RECORDCOUNT|1"
A, B = (1, "a"), (2, "b")
RAW_A = {"t.id": "1", "t.v": "a"}
RAW_B = {"t.id": "2", "t.v": "b"}
LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n"}

# Case name -> (input lines separated by " / ", expected typed rows, expected raw records).
CASES = {
    "lower-case name": ("HDR|t / id|v / 1|a", [], [RAW_A]),
    "padded marker": ("\tHDR|T  / id|v / 1|a", [], [RAW_A]),
    "undeclared name": ("junk / HDR|U / id|v / 1|a", [], [{"u.id": "1", "u.v": "a"}]),
    "repeated section": (f"{H} / 1|a / {F} / {H} / 2|b / {F}", [B], [RAW_A, RAW_B]),
    "empty last section": (f"{H} / 1|a / {F} / {H} / {F}", [], [RAW_A]),
    "row after the footer": (f"{H} / 1|a / {F} / 2|b", [A, B], [RAW_A]),
    "footer before the header": (f"HDR|T / {F} / id|v / 1|a", [A], []),
    "wrong count": (f"{H} / 1|a / FTR|RECORDCOUNT|9", [A], [RAW_A]),
    "reordered header": ("HDR|T / v|id / 7|8", [(7, "8")], [{"t.v": "7", "t.id": "8"}]),
    "quoted pipe": (f'{H} / 1|"a|b"', [(1, "a|b")], [{"t.id": "1", "t.v": '"a'}]),
    "empty value": (f"{H} / 1|", [(1, None)], [{"t.id": "1", "t.v": ""}]),
    "padded value": (f"{H} / 1| a ", [(1, " a ")], [{"t.id": "1", "t.v": " a"}]),
    "carriage return inside": (
        f"{H} / 1|a\rb",
        [(1, "a\rb")],
        [{"t.id": "1", "t.v": "a\rb"}],
    ),
    "long row": (f"{H} / 1|a|z", [A], [RAW_A]),
    "short row": (f"{H} / 1 / 2|b", [(1, None), B], [{"t.id": "1"}, RAW_B]),
    "repeated row": (f"{H} / 1|a / 1|a", [A, A], [RAW_A, RAW_A]),
    "blank before the header": ("HDR|T /  / id|v / 1|a", [A], [RAW_A]),
    "tab as a line": (f"{H} / \t / 1|a", [(None, None), A], [RAW_A]),
    "no rows": (f"{H} / {F} / ", [], []),
    "no section": ("1|a / 2|b", [], []),
    "malformed marker": (
        f"{H} / 1|a / HDR|X-Y / 2|b",
        [A],
        [RAW_A, {"t.id": "HDR", "t.v": "X-Y"}, RAW_B],
    ),
    "doubled name": (
        "HDR|T / id|id / 1|2 / 3",
        [(1, "2"), (3, None)],
        [{"t.id": "2"}, {"t.id": "3"}],
    ),
    "byte-order mark": (f"\N{BYTE ORDER MARK}{H} / 1|a", [A], [RAW_A]),
    "byte-order mark later on": (f" / \N{BYTE ORDER MARK}{H} / 1|a", [], []),
    "unreadable value": (f"{H} / x|a", [(None, "a")], [{"t.id": "x", "t.v": "a"}]),
}


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    files = {
        f"{ending}/{case}": "".join(line + newline for line in lines.split(" / "))
        for case, (lines, _, _) in CASES.items()
        for ending, newline in LINE_ENDINGS.items()
    }
    return read_feed(spark, write_feed(tmp_path_factory.mktemp("cases"), files))


@pytest.fixture(scope="module")
def typed(feed):
    rows_by_file = defaultdict(list)
    conformed_df = conform_to_schema(typed_rows(feed, [TABLE]), TABLE.schema, LINE_KEY)
    for row in sorted(conformed_df.collect()):
        rows_by_file[row.file_name].append((row.id, row.v))
    return rows_by_file


@pytest.fixture(scope="module")
def raw(feed):
    records_by_file = defaultdict(lambda: defaultdict(dict))
    values_df = explode_named_values(
        raw_rows(feed), ["file_name", "line_no", "table_name"]
    )
    for file_name, line_no, table, column, value, _ in sorted(values_df.collect()):
        records_by_file[file_name][line_no][f"{table}.{column}"] = value
    return records_by_file


@pytest.mark.parametrize("ending", LINE_ENDINGS)
@pytest.mark.parametrize("case", CASES)
def test_typed_parsing(typed, case, ending):
    assert typed[f"{ending}/{case}"] == CASES[case][1]


@pytest.mark.parametrize("ending", LINE_ENDINGS)
@pytest.mark.parametrize("case", CASES)
def test_raw_parsing(raw, case, ending):
    assert list(raw[f"{ending}/{case}"].values()) == CASES[case][2]


def test_invalid_utf8_is_replaced_in_typed_parsing_and_fails_raw_parsing(
    spark, tmp_path
):
    # The 0xFF byte is deliberately invalid UTF-8.
    corrupt_feed = read_feed(
        spark, write_feed(tmp_path, {"a.txt": b"HDR|T\nid|v\n1|\xff\n"})
    )
    assert (
        typed_rows(corrupt_feed, [TABLE]).first().line_text
        == "1|\N{REPLACEMENT CHARACTER}"
    )
    with pytest.raises(PySparkException, match="INVALID_UTF8_STRING"):
        raw_rows(corrupt_feed).collect()
