"""Test token counts against the tokenizer libraries applied to full texts."""

from __future__ import annotations

import os
import random
from collections.abc import Callable
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from feedlake.llm.queries import TOKENIZER, document_token_counts
from feedlake.llm.token_counts import count_tokens
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

TEXT_FRAGMENTS = [
    *(" " * size for size in (1, 1, 1, 2, 3, 17, 40)),
    *"\n \r\n \t ▁ ▁▁ \x00 é ﬁ 漢 🙂 \N{NO-BREAK SPACE} \N{REPLACEMENT CHARACTER}".split(
        " "
    ),
    *"the The international n't 2024 . ); <s> </s> <unk> <0x0A>".split(),
    *"<|endoftext|> <|ENDOFTEXT|> <|startoftext|> <|STARTOFTEXT|> </w>".split(),
]


def make_reference_token_counter(tokenizer_name: str) -> Callable[[str], int]:
    path = str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    if tokenizer_name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_reference_tokenizer_on_edge_cases(spark, name):
    rng = random.Random(name)
    count_reference_tokens = make_reference_token_counter(name)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 25))) for n in range(1500)]
    rows += [
        (-7, generate_text(1, 60_000, "bb")),
        (-8, "x" * 20_000),
        (-9, "the old house"),
        *EDGE_CASE_ROWS,
    ]
    results = count_tokens(
        corpus.with_conflicting_columns(documents(spark, rows)), name
    ).collect()
    corpus.assert_columns_preserved(results)
    assert len(results) == len(rows)
    assert [
        row.text
        for row in results
        if row.n_tokens != count_reference_tokens(row.text or "")
    ] == []
    assert [row.n_whole for row in results if row.doc_id == -9] == [3]


def test_document_token_counts_query_on_sample_data(spark, sample_dir):
    count_reference_tokens = make_reference_token_counter(TOKENIZER)
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            num_tokens := count_reference_tokens(doc["text"]),
            num_tokens > 4096,
        )
        for doc in corpus.read_sample_table(sample_dir)
    ]
    assert sorted(document_token_counts(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_handles_empty_input_and_null_text(spark):
    assert count_tokens(documents(spark, []), TOKENIZER).collect() == []
    assert count_tokens(documents(spark, [(1, None)]), TOKENIZER).collect() == [
        (1, None, 0, 0)
    ]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "ranks.tiktoken")
