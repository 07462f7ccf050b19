"""Test that I-Match signatures depend on exactly the terms within the IDF band."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Sequence
from statistics import mean

import numpy as np
import pytest
import regex
from pyspark.sql.functions import substring
from xxhash import xxh64_hexdigest, xxh64_intdigest

from firstdose.llm.imatch import Lexicon, fingerprint_similarity, hash_terms
from firstdose.llm.queries import fingerprint_report
from firstdose.llm.successors import with_successors
from firstdose.sources import workspace
from firstdose.sources.workspace import create_small_dataframe
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_tables_equal

BAND = (1.5, 4.5)


def terms(text: str | None) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def reference_signatures(
    lexicon_terms: set[str], sample_fractions: Sequence[float]
) -> list[str]:
    hashes = sorted(xxh64_intdigest(term.encode(), 42) for term in lexicon_terms)
    signatures = []
    for subset_index, fraction in enumerate(sample_fractions):
        multiplier = xxh64_intdigest(b"", subset_index) | 1
        sampled_hashes = [
            term_hash
            for term_hash in hashes
            if term_hash * multiplier % 2**64 < fraction * 2**64
        ]
        signatures.append(
            xxh64_hexdigest(np.array(sampled_hashes, "<u8"), subset_index)
            if sampled_hashes
            else ""
        )
    return signatures


@pytest.fixture(scope="module")
def texts() -> list[str]:
    return [generate_text(seed, 300) for seed in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark, texts) -> Lexicon:
    return Lexicon.fit(documents(spark, list(enumerate(texts))), idf_band=BAND)


@pytest.fixture(scope="module")
def in_band(texts) -> set[str]:
    doc_frequencies = Counter(term for text in texts for term in terms(text))
    return {
        term
        for term, n_docs in doc_frequencies.items()
        if BAND[0] <= math.log(len(texts) / n_docs) <= BAND[1]
    }


def test_signatures_hash_sorted_terms_of_each_subset(spark, texts, lexicon, in_band):
    assert lexicon.terms.count() == len(in_band)
    for row in lexicon.with_fingerprint(
        documents(spark, list(enumerate(texts)))
    ).collect():
        assert row.fingerprint.split("-") == reference_signatures(
            terms(row.text) & in_band, lexicon.shares
        )


def test_report_compares_each_text_with_edited_and_next_text(
    spark, texts, lexicon, in_band
):
    paired_df = with_successors(
        documents(spark, list(enumerate(texts))), terms=hash_terms("text")
    )
    rows = sorted(
        fingerprint_report(
            paired_df.withColumn("edited", substring("text", 1, 900)), lexicon
        ).collect()
    )
    for row, text, next_text in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        original_sigs, edited_sigs, next_sigs = (
            reference_signatures(terms(content) & in_band, lexicon.shares)
            for content in (text, text[:900], next_text)
        )
        similarities = [
            mean(
                a == b for a, b in zip(original_sigs, other_sigs, strict=True) if a or b
            )
            for other_sigs in (edited_sigs, next_sigs)
        ]
        assert row[1:5] == (
            len(text),
            hashlib.sha256(text[:900].encode()).hexdigest(),
            "-".join(original_sigs),
            "-".join(edited_sigs),
        )
        assert [row.near_edited, row.near_next] == pytest.approx(similarities)


def test_similarity_decreases_with_larger_edits(spark, texts, lexicon, in_band):
    text = texts[0]
    variants = [
        text,
        " ! ".join(reversed(text.upper().split())) + " unheardof",
        f"{text} {min(in_band - terms(text))}",
        text[: len(text) * 9 // 10] + texts[1][: len(text) // 10],
        texts[1],
    ]
    fingerprint_rows = sorted(
        lexicon.with_fingerprint(documents(spark, list(enumerate(variants)))).collect()
    )
    pairs_df = create_small_dataframe(
        spark,
        [
            (fingerprint_rows[0].fingerprint, row.fingerprint)
            for row in fingerprint_rows
        ],
        "a string, b string",
    )
    identical, reordered, extended, edited, unrelated = (
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    )
    assert 1 == identical == reordered > extended > edited > 0.15 > unrelated >= 0


def test_edge_case_fingerprints_match_with_and_without_broadcast(
    odd, lexicon, monkeypatch
):
    broadcast_result_df = lexicon.with_fingerprint(odd)
    assert broadcast_result_df.columns == odd.columns
    text_fingerprints = {
        (row.text or "", row.fingerprint) for row in broadcast_result_df.collect()
    }
    assert (
        len(text_fingerprints)
        == len({fingerprint for _, fingerprint in text_fingerprints})
        == len({text or "" for _, text, _ in make_edge_case_rows()})
    )
    assert broadcast_result_df.where(
        fingerprint_similarity("fingerprint", "fingerprint") == 1
    ).count() == len(make_edge_case_rows())
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    assert_tables_equal(
        Lexicon(lexicon.terms).with_fingerprint(odd), broadcast_result_df
    )


def test_lexicon_fit_on_empty_input_detects_exact_duplicates(no_documents, odd):
    empty_lexicon = Lexicon.fit(no_documents)
    assert empty_lexicon.with_fingerprint(no_documents).count() == 0
    assert (
        empty_lexicon.with_fingerprint(odd).select("fingerprint").distinct().count()
        == 10
    )
