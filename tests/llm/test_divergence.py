"""Test the source divergence audit against reference SQL that cross joins sources and terms."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from firstdose.llm import divergence, queries
from firstdose.llm.divergence import SourceProfiles, term_counts
from firstdose.llm.sql import SOURCE_DIVERGENCE
from firstdose.sources.workspace import create_small_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_tables_equal, to_sorted_tuples


def compute_expected_divergence(data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return pa.table(connection.sql(SOURCE_DIVERGENCE))


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Path to an edge-case corpus.

    Covers nulls, ties, terms at and just below the threshold, sources with no terms and a language with no vocabulary.
    """
    sources = ["web", "Web", "￿", "\U0001f9ee", None, "", "books"]
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80),
            ["en", None, ""][doc_id % 3],
            sources[doc_id % 7],
        )
        for doc_id in range(90)
    ]
    rows += [
        (doc_id, text, "en", source) for doc_id, text, source in make_edge_case_rows()
    ]
    rows += [
        (7, "Tied@TWIN[ÉÉ`x{y\xa0z\x00q_9r\x1c", "de", source)
        for source in ("a", "b", "c")
        for _ in range(4)
    ]
    rows += [(8, "ten nine nine", "de", "d")] * 9 + [
        (9, "ten", "de", "a"),
        (10, None, "de", "mute"),
    ]
    rows += [
        (11, "rare", "fr", "a"),
        (12, "12 34", "fr", "b"),
        *[(13, "alone", "la", "a")] * 10,
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    extra_columns = {
        name: lit("extra")
        for name in (*CONFLICTING_COLUMN_NAMES, "term", "n", "origin", "share")
    }
    docs.withColumns(extra_columns).repartition(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("corpus", ["larger_sample", "odd_corpus"])
def test_query_matches_reference_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert (
        assert_tables_equal(
            queries.source_divergence(spark, data_dir),
            compute_expected_divergence(data_dir),
        )
        > 100
    )


def test_divergences_are_independent_of_tile_and_shard_size(spark, odd_corpus):
    profiles = SourceProfiles.of(spark.read.parquet(f"{odd_corpus}/documents.parquet"))
    assert_tables_equal(
        profiles.divergences(sources_per_tile=2, terms_per_shard=7),
        profiles.divergences(),
    )


def test_term_counts_returns_term_and_document_frequencies(spark):
    rows = [
        ("To be, or NOT to-be É", None, "s"),
        ("be\xa0it 2be", "", "s"),
        (None, "", "s"),
    ]
    counts_df = term_counts(
        create_small_dataframe(spark, rows, "text string, lang string, source string")
    ).drop("lang", "source")
    assert to_sorted_tuples(counts_df) == [
        ("", 0, 3),
        ("be", 3, 2),
        ("be\xa0it", 1, 1),
        ("not", 1, 1),
        ("or", 1, 1),
        ("to", 2, 1),
        ("É", 1, 1),
    ]


@pytest.mark.parametrize(
    "many", [2**63 // 10**9 - 2, 2**63 // 10**9 - 1, 7 * 10**12 + 1]
)
def test_shares_are_exact_when_product_overflows_int64(spark, monkeypatch, many):
    rows = [
        ("en", "a", "the", many, 10),
        ("en", "a", "of", 3, 10),
        ("en", "a", "", 0, 10),
    ]
    counts_df = create_small_dataframe(
        spark, rows, "lang string, source string, term string, n bigint, n_docs bigint"
    )
    monkeypatch.setattr(divergence, "term_counts", lambda docs: counts_df)
    shares = dict(
        to_sorted_tuples(SourceProfiles.of(counts_df).shares.select("term", "share"))
    )
    assert shares == {"of": 1, "the": 1 + 10**9 * (many + 2) // (many + 3 + 4)}


def test_empty_input_returns_no_rows(no_documents):
    profiles = SourceProfiles.of(no_documents)
    assert profiles.divergences().count() == profiles.telling_terms().count() == 0
