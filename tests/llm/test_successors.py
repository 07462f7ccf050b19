"""Tests that each document is paired with its successor in sort order."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

from firstdose.llm import successors
from tests.llm.support import documents, make_edge_case_rows

HASHED_IDS = [(n * 7919**4 % 2**62, f"text {n}") for n in range(300)]


@pytest.mark.parametrize(
    ("rows", "max_buckets"),
    [
        ([], 8),
        ([(5, "alone")], 8),
        ([*make_edge_case_rows(), (8, "tied"), (None, "no id either")], 128),
        (HASHED_IDS, 3),
    ],
    ids=["empty", "one", "odd", "hashed"],
)
def test_successors_follow_sort_order(spark, monkeypatch, capsys, rows, max_buckets):
    monkeypatch.setattr(successors, "MAX_BUCKETS", max_buckets)
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["bucket", "borrowed", "own", "next_text"], lit(1))
    )
    paired_df = successors.with_successors(docs_df, size=length("text"))
    sorted_rows = sorted(
        ((row[0], row[1] or "") for row in rows),
        key=lambda row: (row[0] is not None, row),
    )
    assert Counter(map(tuple, paired_df.collect())) == Counter(
        (doc_id, text, next_text, len(text), len(next_text))
        for (doc_id, text), (_, next_text) in zip(
            sorted_rows, sorted_rows[1:] + sorted_rows[:1], strict=True
        )
    )
    paired_df.select("*").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
