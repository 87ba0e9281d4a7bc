"""Generate a small dataset in which nearly every row is an edge case.

All values are synthetic, and the feed text is deliberately malformed. Values are sampled from short
lists to produce duplicate keys, tied timestamps, and a hot key covering about a third of each table.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from feedlake.schemas import (
    ACCOUNTS,
    BANK_TABLES,
    CUSTOMERS,
    DATE,
    ID,
    SILVER_INPUTS,
    STORED_TABLES,
    TEXT,
    TableSpec,
    extend_schema,
)

_ROW_COUNTS = {
    "transactions": 600,
    "loanpayments": 150,
    "branches": 12,
    "accounttypes": 12,
}
# Accounts with no transactions, inactive at the end of 2025 for 90 days, 89 days and an unknown time.
_EDGE_ROWS = {
    "accounts": [
        {"accountid": 901, "opendate": datetime(2025, 10, 2, 23, 59)},
        {"accountid": 902, "opendate": datetime(2025, 10, 3)},
        {"accountid": 903},
    ]
}
_EDGE_IDS = [0, -7, 2**31, 2**63 - 1, -(2**63)]
_AMOUNTS = ["0", "-5", "-5", "-5", "5", "12.34", "-250", "-1000.01", "900"]
_EDGE_AMOUNTS = ["9999999999999999.99", "-9999999999999999.99"]
_TIMES = [
    datetime(2025, 6, 30, 23, 59, 59),
    datetime(2025, 9, 1),
    datetime(2025, 10, 2),
    datetime(2025, 11, 30, 23, 55),
    datetime(2025, 12, 3),
    datetime(2025, 12, 31),
]
# The first timestamp falls in New York's daylight saving time gap.
_EDGE_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(1, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]
_OFFSET_SECONDS = [0, 0, 0.5, 300, 300.000001, 86_399.999999, 86_400]
_TEXTS = ["", " ", "a", "a", "A", "a ", "é", "～", "\U0001f3e6", 'a|"b"']
_VALUES_BY_COLUMN = {
    "channel": ["POS", "Online", "ATM", "Automated", "pos"],
    "currency": ["GBP", "GBP", "GBP", "gbp", "EUR"],
    "description": ["RENT", "RENT", " rent ", "straße", ""],
    "kycstatus": ["Passed", " PASSED ", "Waiting", " "],
    "status": ["Active", "active ", "Closed", "Defaulted"],
    "email": [
        "",
        " ",
        "É@x.test",
        "é@x.test",
        *(f"P{n} @x.test" for n in range(90)),
        "p1@X.test",
    ],
    "nationalinsurancenumber": ["p1@x.test", *(f"qq {n}" for n in range(200))],
    "phone": ["123456789", "+44 (0)0000 000001", *(f"{n:011}" for n in range(200))],
}
_RAW_VALUES_BY_TYPE = {
    IntegralType: [
        "007",
        " 2 ",
        "+3",
        "1.5",
        "n/a",
        "3000000000",
        "9" * 19,
        "4\t",
        '"5"',
    ],
    DecimalType: [
        "1.005",
        "-1.005",
        "1e3",
        "1E-9",
        "1,204.50",
        ".5",
        "1" * 17,
        " 2.50 ",
        "1e99",
    ],
    TimestampNTZType: [
        "2025-02-30",
        "2025",
        " 1949-02-03 ",
        "2025-03-09 02:30:00.25",
        "2025-03-09T04:30:00+02:00",
        "2025-03-09T02:30:00Z",
        "2025-01-01 24:00:00",
        "2025-01-01\N{NO-BREAK SPACE}",
    ],
    StringType: [
        " a ",
        "007",
        '"a|b"',
        '12" pan',
        'a "b" c',
        '""',
        '" "',
        "TRUE",
        "é\t",
    ],
}
_MALFORMED_LINES = [
    "",
    "  ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{BYTE ORDER MARK}HDR|ACCOUNTS",
    "FTR|",
    " FTR|RECORDCOUNT|1",
    "FTR|RECORDCOUNT|many",
    "HDR",
    "|",
]


def write_edge_case_dataset(data_dir: Path, seed: int = 0) -> None:
    """Generate all tables of the dataset and write them to ``data_dir`` as Parquet."""
    rng = random.Random(seed)
    for table in STORED_TABLES:
        rows = _generate_rows(
            rng, table, _ROW_COUNTS.get(table.name, 40)
        ) + _EDGE_ROWS.get(table.name, [])
        _write(data_dir / f"bank_{table.name}.parquet", rows, table.schema)

    metadata_schema = extend_schema(StructType(), update_no=ID, feed_date=DATE)
    for name, table in (("account_updates", ACCOUNTS), ("customer_updates", CUSTOMERS)):
        rows = [
            {
                **row,
                "update_no": update_no,
                "feed_date": date(2025, 12, rng.choice([1, 3, 4, 31])),
            }
            for update_no, row in enumerate(_generate_rows(rng, table, 50))
        ]
        _write(
            data_dir / f"{name}.parquet",
            rows,
            StructType([*metadata_schema, *table.schema]),
        )

    archive_schema = extend_schema(
        StructType(), feed_date=DATE, file_name=TEXT, line_no=ID, line_text=TEXT
    )
    _write(data_dir / "feed_lines.parquet", _generate_archive_rows(rng), archive_schema)


def _write(path: Path, rows: list[dict], schema: StructType) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def _generate_rows(rng: random.Random, table: TableSpec, count: int) -> list[dict]:
    rows = [
        {field.name: _generate_value(rng, field) for field in table.schema}
        for _ in range(count)
    ]
    return [*rows, *rng.choices(rows, k=count // 4), dict.fromkeys(table.columns)]


def _generate_value(rng: random.Random, field: StructField) -> object:
    if rng.random() < (0.6 if field.name == "closedate" else 0.08):
        return None
    use_edge_value = rng.random() < 0.05
    match field.dataType:
        case LongType():
            return rng.choice(_EDGE_IDS) if use_edge_value else _id(rng, field.name)
        case IntegerType():
            return rng.choice([0, 12, 360])
        case DecimalType(scale=scale):
            return Decimal(
                rng.choice(_EDGE_AMOUNTS if use_edge_value and scale == 2 else _AMOUNTS)
            )
        case TimestampNTZType() if use_edge_value:
            return rng.choice(_EDGE_TIMES)
        case TimestampNTZType():
            return rng.choice(_TIMES) + timedelta(seconds=rng.choice(_OFFSET_SECONDS))
    return rng.choice(_VALUES_BY_COLUMN.get(field.name, _TEXTS))


def _id(rng: random.Random, column: str) -> int:
    max_id = 400 if column == "transactionid" or rng.random() < 0.15 else 25
    return 1 if rng.random() < 0.3 else rng.randint(2, max_id)


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    file_names = [
        "a.txt",
        "B.txt",
        "",
        "_hidden",
        "in/ü 50%+~*[1].txt",
        "～",
        "\U0001f3e6",
    ]
    files = {
        (date(2026, 1, day), name): _generate_file_lines(
            rng, sections=rng.randint(0, 5)
        )
        for day in (1, 2, 5)
        for name in rng.sample(file_names, 5)
    }
    long_file_lines = files[date(2026, 1, 1), "long.txt"] = _generate_file_lines(
        rng, sections=25
    )
    files[date(2026, 1, 2), "copy.txt"] = [line + "\r" for line in long_file_lines]
    files[date(2026, 1, 2), "shuffled.txt"] = rng.sample(
        long_file_lines, len(long_file_lines)
    )
    for day in (1, 5):
        files[date(2026, 1, day), "book.txt"] = [
            line
            for table in SILVER_INPUTS
            for line in [
                f"HDR|{table.section}",
                table.key,
                *(_generate_delimited_row(rng, table) for _ in range(12)),
            ]
        ]
    files[date(2026, 1, 9), "note.txt"] = ["no section today"]

    rows = []
    for (day, name), lines in files.items():
        increments = rng.choices(rng.choice([[1], [1, 1, 2, 1000]]), k=len(lines) - 1)
        line_numbers = accumulate(increments, initial=rng.choice([1, 0, -40, 2**40]))
        rows += [
            {"feed_date": day, "file_name": name, "line_no": line_no, "line_text": line}
            for line_no, line in zip(line_numbers, lines, strict=True)
        ]
    rng.shuffle(rows)
    return rows


def _generate_file_lines(rng: random.Random, sections: int) -> list[str]:
    lines = rng.choice([[], [], ["sent by the core system"]])
    for _ in range(sections):
        lines = lines + _generate_section_lines(rng)
    first_line, *remaining_lines = lines or [""]
    bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
    line_ending = rng.choice(["", "", "\r", "\r\r"])
    return [line + line_ending for line in [bom + first_line, *remaining_lines]]


def _generate_section_lines(rng: random.Random) -> list[str]:
    table = rng.choice([*BANK_TABLES, *SILVER_INPUTS * 4])
    name = table.section
    columns = [column.capitalize() for column in table.columns]
    marker = rng.choice(
        [f"HDR|{name}"] * 9 + [f"HDR|{name.lower()}", f" HDR|{name} ", "HDR|A-B"]
    )
    header = rng.choice(
        [columns] * 6
        + [columns[::-1], columns[:-1], [*columns, "x.y"], columns[:2] * 2]
    )
    rows = [
        _generate_delimited_row(rng, table) for _ in range(rng.choice([0, 1, 6, 12]))
    ]
    footer = rng.choice([[f"FTR|RECORDCOUNT|{len(rows)}", ""]] * 4 + [[]])
    lines = [
        marker,
        *["|".join(header)] * (len(rows) > 0 or rng.random() < 0.5),
        *rows,
        *footer,
    ]
    for extra_line in rng.sample(
        [*_MALFORMED_LINES, _generate_delimited_row(rng, table)],
        rng.choice([0, 0, 1, 2]),
    ):
        lines.insert(rng.randint(1, len(lines)), extra_line)
    return lines


def _generate_delimited_row(rng: random.Random, table: TableSpec) -> str:
    fields = [_generate_field_text(rng, field) for field in table.schema]
    return "|".join(rng.choice([fields] * 8 + [fields[:3], [*fields, "", "extra"]]))


def _generate_field_text(rng: random.Random, field: StructField) -> str:
    if rng.random() < 0.1:
        dirty_values = next(
            values
            for dtype, values in _RAW_VALUES_BY_TYPE.items()
            if isinstance(field.dataType, dtype)
        )
        return rng.choice([*dirty_values, " "])
    value = _generate_value(rng, field)
    return "" if value is None else str(value)
