"""Test that BPE encoding and decoding match the ``tokenizers`` reference implementation."""

from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from firstdose.llm import bpe, queries
from firstdose.llm.vocabularies import resolve_tokenizer_path
from firstdose.sources.workspace import create_small_dataframe
from tests.llm.support import make_edge_case_rows, generate_text, read_rows

FRAGMENTS = st.sampled_from(
    [*" \n\t\xa0\x1c'e7½!中", "  ", "'s", "'ll", "'r", "the", "==", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path) -> bpe.Vocabulary:
    return bpe.Vocabulary(Path(path).read_bytes())


def encode_with_library(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def encode_with_vocabulary(
    vocabulary: bpe.Vocabulary, texts: list[str]
) -> list[list[int]]:
    chunks = [
        pa.array([text.encode() for text in batch], pa.binary())
        for batch in (texts[:2], texts[2:])
    ]
    return [ids for chunk in vocabulary.encode(chunks) for ids in chunk.to_pylist()]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=3), max_size=20).map("".join)))
@example(
    [
        generate_text(1, 500),
        " " * 100_001,
        "a" * 50_003,
        "",
        "-" * 70 + "=" * 41,
        "it'",
        "s",
        "<|endof",
        "text|>",
    ]
)
def test_token_ids_match_reference(vocabulary, library, texts):
    assert encode_with_vocabulary(vocabulary, texts) == encode_with_library(
        library, texts
    )


def test_pretokenization_matches_reference_across_unicode_planes(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)}'d  {chr(code_point)}"
        for code_point in code_points
    ]
    assert encode_with_vocabulary(vocabulary, texts) == encode_with_library(
        library, texts
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.randoms(use_true_random=False),
    st.lists(st.text("ab <>", max_size=25), max_size=8),
)
def test_shuffled_merges_and_overlapping_special_tokens_match_reference(rng, texts):
    tokens, merges = ["a", "b", "Ġ"], []
    for _ in range(10):
        merges.append((rng.choice(tokens), rng.choice(tokens)))
        tokens.append("".join(merges[-1]))
    rng.shuffle(merges)
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(sorted({*ByteLevel.alphabet(), *tokens}))
    }
    tokenizer = Tokenizer(BPE(token_to_id, merges))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<a", "<a b", ">>"])
    texts = [*texts, "abababab", "aaaaaaa", "aabaabaab"]
    assert encode_with_vocabulary(
        bpe.Vocabulary(tokenizer.to_str().encode()), texts
    ) == encode_with_library(tokenizer, texts)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(90, 260) | st.integers(0, 50_300) | st.just(50_256)))
)
def test_decoding_arbitrary_ids_matches_reference(vocabulary, library, id_sequences):
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert (
        vocabulary.decode(pa.array(id_sequences, pa.list_(pa.int32()))).to_pylist()
        == expected
    )


@pytest.mark.parametrize("bytes_per_index", [1, bpe.BYTES_PER_INDEX])
def test_edge_case_rows_round_trip(odd, path, library, bytes_per_index):
    actual = bpe.decode(
        bpe.encode(odd, path, bytes_per_index=bytes_per_index), path
    ).collect()
    expected = (
        (doc_id, tuple(*encode_with_library(library, [text or ""])), text or "")
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == Counter(
        expected
    )
    assert (
        bpe.encode(
            odd, path, round_trip=True, bytes_per_index=bytes_per_index
        ).collect()
        == actual
    )


def test_decode_preserves_rows_and_other_columns(spark, path):
    rows = [
        (1, None, "old"),
        (2, [], None),
        *[(3, [None, 64, -1, 2**40, 65], "old")] * 2,
    ]
    df = create_small_dataframe(
        spark, rows, "`with.dot` int, ids array<bigint>, text string"
    )
    assert [tuple(row) for row in bpe.decode(df, path).collect()] == [
        (*row[:2], text) for row, text in zip(rows, ["", "", "ab", "ab"], strict=True)
    ]


def test_handles_empty_input_and_empty_texts(odd, no_documents, path):
    assert bpe.decode(bpe.encode(no_documents, path), path).count() == 0
    assert {
        len(row.ids)
        for row in bpe.encode(odd.withColumn("text", lit("")), path).collect()
    } == {0}


def test_rejects_non_byte_level_tokenizer(odd):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(odd, resolve_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_query_hashes_full_texts(spark, larger_sample, library):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = read_rows(larger_sample)
    encoded = zip(
        rows, encode_with_library(library, [row["text"] for row in rows]), strict=True
    )
    expected = [
        (
            row["doc_id"],
            len(ids),
            compute_digest(",".join(map(str, ids))),
            compute_digest(row["text"]),
        )
        for row, ids in encoded
    ]
    actual_df = queries.bpe_round_trip(spark, larger_sample)
    assert dict(actual_df.dtypes)["n_tokens"] == "bigint"
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
