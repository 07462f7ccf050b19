"""Tests for deduplicating documents and joining them to materialized decisions with one shuffle per side."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from firstdose.llm.corpus import deduplicate_by_key, row_key
from firstdose.sources.workspace import materialize, create_small_dataframe


def test_join_shuffles_each_side_once_and_removes_duplicates(odd):
    join_key = row_key("source")
    decisions_df = materialize(odd.select(join_key.alias("row_key")).distinct())
    joined_df = decisions_df.join(deduplicate_by_key(odd, join_key), "row_key").select(
        "document.*"
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == 2
    assert Counter(joined_df.collect()) == Counter(set(odd.collect()))


def test_deduplication_is_deterministic_when_non_key_columns_differ(spark):
    for langs in permutations(["fr", None, "de"]):
        docs = create_small_dataframe(
            spark,
            [(1, "same", lang) for lang in langs],
            "doc_id int, text string, lang string",
        )
        assert deduplicate_by_key(docs, row_key()).select(
            "document.lang"
        ).collect() == [("de",)]
