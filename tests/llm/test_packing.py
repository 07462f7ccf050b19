"""Tests that packing preserves every token and produces sequences equal to the concatenated documents."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit
from tokenizers import Tokenizer

from firstdose.llm import queries
from firstdose.llm.offsets import with_offsets
from firstdose.llm.packing import ID_TYPE, assemble_sequences, file_order, pack
from firstdose.llm.vocabularies import load_encoder, resolve_tokenizer_path
from firstdose.sources.workspace import materialize, create_small_dataframe
from tests.llm.support import documents, make_edge_case_rows, generate_text, read_rows


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_offsets_are_global_prefix_sums(spark):
    df = spark.range(1000).repartition(5).withColumn("amount", col("id") % 7)
    actual = with_offsets(df, [desc("id")], ahead=col("amount"), place=lit(1)).collect()
    assert {row.id: (row.place, row.ahead) for row in actual} == {
        n: (999 - n, sum(higher_id % 7 for higher_id in range(n + 1, 1000)))
        for n in range(1000)
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from([" ", "\n", "'s", "'ll", "<|endoftext|>", " ", "12"])
    ).map("".join)
)
def test_encoder_matches_tokenizers_library(path, ids_of, text):
    assert (
        load_encoder(Path(path).read_bytes()).encode(text).tolist() == ids_of(text)[:-1]
    )


def test_encoder_handles_long_whitespace_runs_and_other_tokenizer_types(path, ids_of):
    padded_text = " " * 1_100_000 + "x"
    assert (
        load_encoder(Path(path).read_bytes()).encode(padded_text).tolist()
        == ids_of(padded_text)[:-1]
    )
    word_bpe_path = resolve_tokenizer_path("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(word_bpe_path)
        .encode("Some  Words", add_special_tokens=False)
        .ids
    )
    assert (
        load_encoder(Path(word_bpe_path).read_bytes()).encode("Some  Words").tolist()
        == expected
    )


def test_pieces_reconstruct_documents_and_fill_sequences(odd, path, ids_of):
    packed_df = pack(odd, path, length=100)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    stream, ids_by_document = [], defaultdict(list)
    for piece in pieces:
        token_ids = ids_by_document[piece.doc_position, piece.doc_id, piece.doc_tokens]
        assert (piece.sequence_id, piece.offset) == divmod(len(stream), 100)
        assert piece.start == len(token_ids) and 0 < piece.length <= 100 - piece.offset
        token_ids += np.frombuffer(piece.ids, ID_TYPE).tolist()
        stream += token_ids[piece.start : piece.start + piece.length]
    assert all(
        len(ids) == n_tokens for (_, _, n_tokens), ids in ids_by_document.items()
    )
    expected = Counter(
        (doc_id, *ids_of(text)) for doc_id, text, _ in make_edge_case_rows()
    )
    assert (
        Counter((doc_id, *ids) for (_, doc_id, _), ids in ids_by_document.items())
        == expected
    )

    sequences = sorted(assemble_sequences(packed_df, length=100, pad_id=7).collect())
    assert (
        np.frombuffer(b"".join(row.ids for row in sequences), ID_TYPE).tolist()[
            : len(stream)
        ]
        == stream
    )
    boundaries = [
        (row.sequence_id, *boundary) for row in sequences for boundary in row.boundaries
    ]
    assert boundaries == [
        (p.sequence_id, p.offset, p.length, p.doc_id, p.start) for p in pieces
    ]


@pytest.mark.parametrize(("text", "padding"), [("a b", [7] * 5), ("a b c", [])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, path, ids_of, text, padding
):
    (sequence,) = assemble_sequences(
        pack(documents(spark, [(1, text)]), path, length=8), length=8, pad_id=7
    ).collect()
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == ids_of(text) + padding


def test_file_order_preserves_write_order(spark, path):
    df = create_small_dataframe(
        spark,
        [(n, generate_text(n, 3 * n)) for n in range(60)],
        "doc_id bigint, text string",
    )
    stored_df = materialize(
        df.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
    )
    pieces_df = (
        pack(stored_df, path, section=file_order(stored_df))
        .where("start = 0")
        .orderBy("doc_position")
    )
    assert [piece.doc_id for piece in pieces_df.collect()] == list(range(60))


def test_empty_input_returns_no_sequences(no_documents, path):
    assert assemble_sequences(pack(no_documents, path)).count() == 0


def test_packed_pieces_query_checksums_each_piece(spark, sample, ids_of):
    expected, position = [], 0
    for row in read_rows(sample):
        ids = np.array(ids_of(row["text"]), "<u4")
        start = 0
        while start < len(ids):
            piece = ids[start : start + 1024 - position % 1024]
            expected.append(
                (
                    row["doc_id"],
                    start,
                    len(piece),
                    zlib.crc32(piece),
                    len(ids),
                    *divmod(position, 1024),
                )
            )
            start = start + len(piece)
            position = position + len(piece)
    assert sorted(
        row[:7] for row in queries.packed_pieces(spark, sample).collect()
    ) == sorted(expected)
