"""Test the corpus pipeline on synthetic cases, stage by stage and end to end."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import create_map, length, lit

from corpus_pipeline import STAGES, run
from feedlake.scaling.scratch import materialize
from tests.helpers import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 25)
CLEAN_TEXTS = {n: generate_text(n, 100) for n in range(20)}
DIRTY_TEXTS = {
    20: "12345 67890",
    21: "これは試験のための文です",
    22: generate_text("copied", 3000),
    23: generate_text("copied", 3000),
    24: generate_text("copied", 3001),
    25: f"{generate_text(25, 50)}<{PASSAGE}>",
    26: f"{generate_text(26, 50)}[{PASSAGE}]",
    27: PASSAGE,
    28: f"{generate_text(28, 50)} {ITEM}",
}


def create_documents_with_metadata(spark, rows: list[tuple]):
    docs = documents(spark, rows, "lang", "source")
    return docs.withColumn("n_chars", length("text").cast("long"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, "aa", "web") for n, text in CLEAN_TEXTS.items()]
    rows += [(n, text, None, None) for n, text in DIRTY_TEXTS.items()]
    create_documents_with_metadata(spark, rows).write.parquet(
        f"{path}/documents.parquet"
    )
    documents(spark, [(1, ITEM)]).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.schema == docs.schema
        dropped_ids.append(
            {row.doc_id for row in docs.collect()}
            - {row.doc_id for row in filtered_df.collect()}
        )
        docs = filtered_df
    assert dropped_ids == [{20, 21}, {23, 24}, {27}, {28}]
    deduplicated_texts = {
        22: DIRTY_TEXTS[22],
        25: f"{generate_text(25, 50)}<>",
        26: f"{generate_text(26, 50)}[]",
    }
    expected = {
        (n, text, len(text)) for n, text in (CLEAN_TEXTS | deduplicated_texts).items()
    }
    assert {(row.doc_id, row.text, row.n_chars) for row in docs.collect()} == expected


def test_full_pipeline_outputs_upsampled_mix(spark, folder):
    mixed_df = run(spark, folder)
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    doc_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert (
        all(doc_counts.pop(n) == 2 for n in CLEAN_TEXTS)
        and 22 in doc_counts
        and doc_counts.keys() <= {22, 25, 26}
    )


# In addition to the two long texts, the short text "one id" is classified as the synthetic language.
@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(dict(STAGES).values(), (3, 8, 11, 13, None)))
)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, folder, stage, kept
):
    docs = corpus.with_conflicting_columns(
        create_documents_with_metadata(
            spark, [*EDGE_CASE_ROWS, *[(None, generate_text(0, 50_000))] * 2]
        )
    )
    docs = docs.withColumns({"lang_pred": lit(1), "a.b": lit(2), "map": create_map()})
    result_df = stage(spark, docs, folder)
    assert get_physical_plan(result_df).count("ArrowEvalPython") <= 1
    rows = result_df.collect()
    corpus.assert_columns_preserved(rows)
    assert result_df.drop("epoch").dtypes == docs.dtypes and kept in (None, len(rows))
    assert stage(spark, docs.limit(0), folder).collect() == []
