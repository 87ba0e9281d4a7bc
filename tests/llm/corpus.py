"""Small synthetic corpora and shared helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ei ver ach tz ö ü".split(),
    "cc": "да но ми ре ск ов ий ть".split(),
}

#: Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMNS = (
    "score spans leaks size target fingerprint doc_key working key place block others weight draw"
    " lot quota source_key more_leaks join_salt right_key"
).split()

#: (doc_id, text) rows covering nulls, blanks, a duplicate row, a duplicate ID and unusual characters.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f "),
    (-4, "1234 ... 5678"),
    (-5, "said twice, word for word"),
    (-5, "said twice, word for word"),
    (-6, "one id"),
    (-6, "two texts"),
    (None, "a text without an id"),
    (None, None),
    (2**63 - 1, "ÀB\N{NO-BREAK SPACE}İ \x00 ▁ 漢字 🙂\N{LINE SEPARATOR}END"),
]


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic pseudo-random text in a synthetic language."""
    rng = random.Random(f"{seed}{lang}")
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str, parts: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and extra string columns in ``parts`` partitions."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *extra_columns), pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(parts)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(rows: Iterable, *overwritten: str) -> None:
    """Assert that of the :func:`with_conflicting_columns` columns, exactly ``overwritten`` changed."""
    for row in rows:
        assert len(row) == len(row.asDict())
        assert [name for name in CONFLICTING_COLUMNS if row[name] != "mine"] == list(
            overwritten
        )


def read_sample_table(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
