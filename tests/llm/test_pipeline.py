"""End-to-end tests that each pipeline stage's output propagates to the packed sequences."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from firstdose.llm import recipe
from firstdose.llm.corpus import read_table
from firstdose.llm.packing import ID_TYPE
from firstdose.llm.vocabularies import resolve_tokenizer_path
from firstdose.sources.workspace import materialize, create_small_dataframe
from tests.llm.support import documents, make_edge_case_rows, generate_text

pytestmark = pytest.mark.filterwarnings(f"ignore:{recipe.PSEUDONYM_KEY_SETTING}")

# Synthetic email address used as test data.
EMAIL_ADDRESS = "pat.sample@example.com"


def write_corpus(spark, corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, f"{generate_text(n, 99)} {EMAIL_ADDRESS}", "abc"[n % 3]) for n in range(90)
    ]
    low_quality_rows = [
        (n, generate_text(n, 100).replace(" ", "### "), "a") for n in range(100, 130)
    ]
    edge_case_rows = [
        (200, clean_rows[0][1], "b"),
        clean_rows[1],
        (201, "too short", "a"),
        (202, None, None),
    ]
    labels = [*((n, 1) for n in range(60)), *((n, 0) for n in range(100, 120))]
    corpus_dir = write_corpus(
        spark, tmp_path, [*clean_rows, *low_quality_rows, *edge_case_rows], labels
    )

    docs_df = read_table(spark, corpus_dir, "documents")
    columns, results, plans = docs_df.columns, {}, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        result_df = stage(spark, docs_df, corpus_dir)
        results[name], plans[name] = (
            result_df.collect(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )
        docs_df = materialize(result_df)

    assert sorted(row.doc_id for row in results["quality_rules"]) == sorted(
        [*range(90), 1, 200]
    )
    assert sorted(row.doc_id for row in results["near_duplicates"]) == list(range(90))
    assert len({row.text.split()[-1] for row in results["pii"]} - {EMAIL_ADDRESS}) == 1
    assert Counter(row.source for row in results["mixing"]) == {
        "a": 15,
        "b": 30,
        "c": 45,
    }
    assert not any(
        node in plans[name]
        for name in ("quality_rules", "pii", "mixing")
        for node in ("Python", "Arrow")
    )
    assert not any("Broadcast" in plans[name] for name in ("near_duplicates", "mixing"))
    ids_by_position = defaultdict(list)
    for piece in sorted(
        results["packing"], key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        ids_by_position[piece.doc_position] += np.frombuffer(
            piece.ids, ID_TYPE
        ).tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(recipe.PACKING_TOKENIZER))
    decoded = [
        tokenizer.decode(token_ids[:-1]) for token_ids in ids_by_position.values()
    ]
    assert decoded == [row.text for row in results["mixing"]] and not any(
        EMAIL_ADDRESS in text for text in decoded
    )


@pytest.mark.parametrize(
    ("rows", "packed"),
    [(make_edge_case_rows(), {1, 7, 8, None, 2**40}), ([], set())],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, rows, packed):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert {piece.doc_id for piece in pieces_df.collect()} == packed
