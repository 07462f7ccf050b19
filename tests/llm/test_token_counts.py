"""Tests that prefix token counts match encoding each prefix from scratch."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from firstdose.llm import queries
from firstdose.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from firstdose.llm.vocabularies import resolve_tokenizer_path
from firstdose.sources.workspace import materialize
from tests.llm.support import documents, make_edge_case_rows, generate_text, read_rows

FRAGMENTS = st.sampled_from(
    [" ", "   ", "▁", "a", "the", "ing", "\r", "\n", "-", "==", ");", "<s>", "7", "中"]
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def n_tokens(path):
    tokenizer = SentencePieceProcessor(model_file=path)
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def counter(path) -> PrefixCounter:
    return PrefixCounter(Path(path).read_bytes())


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), max_size=30).map("".join), min_size=1
    )
)
@example([generate_text(1, 150), " " * 90, "a" * 150, "", "-" * 70 + "=" * 40])
def test_prefix_counts_match_sentencepiece(counter, n_tokens, texts):
    counts, bounds = counter.count(texts)
    for text, (start, end) in zip(texts, pairwise(bounds), strict=True):
        assert counts[start:end].tolist() == [
            n_tokens(text[:n]) for n in range(len(text) + 1)
        ]


def test_stored_counts_support_truncation_and_token_budget_lookups(
    spark, path, n_tokens
):
    text = "Understanding internationalisation, straightforwardly"
    expected = [n_tokens(text[:n]) for n in range(len(text) + 1)]
    assert expected != sorted(expected)
    counts_df = materialize(prefix_token_counts(documents(spark, [(1, text)]), path))
    budgets = range(-1, expected[-1] + 2)
    max_lengths = counts_df.select(
        *(longest_prefix_within("prefix_tokens", budget) for budget in budgets)
    ).first()
    assert list(max_lengths) == [
        max((n for n, c in enumerate(expected) if c <= b), default=None)
        for b in budgets
    ]
    prefix_counts = counts_df.select(
        *(tokens_in_prefix("prefix_tokens", n) for n in (0, 20, 999))
    ).first()
    assert list(prefix_counts) == [0, expected[20], expected[-1]]


def test_handles_edge_cases_and_empty_input(odd, no_documents, path, n_tokens):
    actual_df = prefix_token_counts(odd, path).selectExpr(
        "doc_id", "n_bytes", "n_tokens", "size(prefix_tokens) - 1"
    )
    expected = (
        (n, len((text or "").encode()), n_tokens(text), len(text or ""))
        for n, text, _ in make_edge_case_rows()
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
    assert prefix_token_counts(no_documents, path).count() == 0


def test_token_counts_query_counts_full_texts(spark, larger_sample, n_tokens):
    texts = {row["doc_id"]: row["text"] for row in read_rows(larger_sample)}
    actual = queries.token_counts(spark, larger_sample).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts) and any(
        row.over_limit for row in actual
    )
    for row in actual:
        text = texts[row.doc_id]
        assert row[1:4] == (len(text.encode()), n_tokens(text), n_tokens(text) > 4096)
        assert n_tokens(text[: row.chars_in_limit]) <= 4096
        assert (n_tokens(text[: row.chars_in_limit + 1]) > 4096) == row.over_limit
