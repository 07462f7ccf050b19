"""Byte-level BPE encoding and decoding, compatible with the tokenizers library.

Each task splits its texts into words, deduplicates them, and applies the merges to all distinct words using a single
pair occurrence index (see ``pair_index``). No shuffle is needed, and a failed task can simply be retried.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

from firstdose.llm.batches import (
    MAX_BATCH_TEXT_BYTES,
    lengths_to_offsets,
    group_batches,
    chunk_slices,
)
from firstdose.llm.expressions import text_or_empty
from firstdose.llm.pair_index import Merges, merge_words
from firstdose.llm.vocabularies import BYTE_OF_SYMBOL, broadcast_file
from firstdose.llm.word_splits import mark_word_starts

BYTES_PER_INDEX = 1 << 24
_MAX_BATCH_IDS = MAX_BATCH_TEXT_BYTES // 4


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    round_trip: bool = False,
    bytes_per_index: int = BYTES_PER_INDEX,
) -> DataFrame:
    """Tokenize each document's full text with the given tokenizer file, returning ``doc_id`` and token ``ids``.

    Special tokens are not added, but any that appear in the text are encoded as their ids. Partitions with more than
    ``bytes_per_index`` of text are indexed in chunks, which bounds memory without affecting the ids. ``round_trip``
    adds the ``text`` that ``decode`` would return, computed in the same task to avoid a second Python worker.

    Null and empty texts produce an empty id list. Each input row produces one output row, including duplicates and
    rows with a null id. Other columns are dropped regardless of name, and empty input produces empty output.
    """
    content = _broadcast_file(docs_df.sparkSession, tokenizer_path)
    texts_df = docs_df.select("doc_id", text_or_empty().cast("binary").alias("text"))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_batches(batches, bytes_per_index):
            vocabulary = load_vocabulary(content.value)
            for batch, ids in zip(
                group,
                vocabulary.encode([batch["text"] for batch in group]),
                strict=True,
            ):
                encoded = batch.select(["doc_id"]).append_column("ids", ids)
                yield (
                    encoded.append_column("text", vocabulary.decode(ids))
                    if round_trip
                    else encoded
                )

    schema = texts_df.select("doc_id").schema.add("ids", ArrayType(IntegerType()))
    return texts_df.mapInArrow(
        encode_partition, schema.add("text", "string") if round_trip else schema
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``text`` column, replacing it if it already exists.

    Invalid UTF-8, e.g. from ids truncated mid-character, is replaced with U+FFFD. Null and out-of-vocabulary ids are
    skipped, and a null or empty list decodes to an empty string. All rows and other columns are preserved.
    """
    content = _broadcast_file(encoded_df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        row_slices = chunk_slices(
            pc.list_value_length(ids).fill_null(0).to_numpy(), _MAX_BATCH_IDS
        )
        return pa.concat_arrays(
            [
                load_vocabulary(content.value).decode(ids[row_slice])
                for row_slice in row_slices
            ]
        )

    return encoded_df.withColumn("text", decode_ids("ids"))


class Vocabulary:
    """A byte-level BPE vocabulary parsed from tokenizer JSON. Other tokenizer types raise ``ValueError``."""

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        _require_byte_level(spec)
        vocab = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._byte_ids = np.array(
            [
                vocab[symbol]
                for symbol in sorted(BYTE_OF_SYMBOL, key=BYTE_OF_SYMBOL.get)
            ],
            np.int32,
        )

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special_words = pa.array(
            [token.encode() for token in special_tokens], pa.binary()
        )
        self._special_ids = np.array(list(special_tokens.values()), np.int32)
        longest_first = sorted(self._special_words.to_pylist(), key=len, reverse=True)
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        id_to_bytes = {
            token_id: _spelling(token)
            for token, token_id in (vocab | special_tokens).items()
        }
        # All unknown ids map to the last entry, which is empty.
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

    def encode(self, chunks: Sequence[pa.BinaryArray]) -> Iterator[pa.ListArray]:
        """Encode UTF-8 texts, yielding one array of token id lists per chunk. All chunks share one pair index."""
        words, text_offsets = zip(*map(self._words, chunks), strict=True)
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        tokens = self._tokens(dict_encoded.dictionary)
        chunk_offsets = lengths_to_offsets([offsets[-1] for offsets in text_offsets])
        for (start, end), offsets in zip(
            pairwise(chunk_offsets), text_offsets, strict=True
        ):
            word_tokens = tokens.take(dict_encoded.indices[start:end])
            yield pa.ListArray.from_arrays(
                word_tokens.offsets.take(offsets), word_tokens.values
            )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string."""
        flat_ids = ids.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, token_bytes), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _words(self, chunk: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize texts into a flat word array and per-text offsets. Each special token is a single word."""
        texts = chunk.to_pylist()
        content = b"".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        matches = (
            match
            for span in pairwise(offsets)
            for match in self._special_pattern.finditer(content, *span)
        )
        special_spans = np.array([match.span() for match in matches], np.int64).reshape(
            -1, 2
        )
        is_start = mark_word_starts(content, np.append(offsets, special_spans))
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(starts) - 1,
            [None, pa.py_buffer(starts), pa.py_buffer(content)],
        )
        return words, starts.searchsorted(offsets)

    def _tokens(self, words: pa.BinaryArray) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        content = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        ids, offsets = merge_words(self._byte_ids[content], offsets, self._merges)
        # Append a single-id list per special token, and use it instead of the BPE output for matching words.
        offsets = np.append(
            offsets, offsets[-1] + 1 + np.arange(len(self._special_ids))
        )
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.append(ids, self._special_ids)
        )
        special_indices = (
            pc.index_in(words, self._special_words).fill_null(-1).to_numpy()
        )
        return id_lists.take(
            np.where(
                special_indices < 0, np.arange(len(words)), len(words) + special_indices
            )
        )


@lru_cache(maxsize=2)
def load_vocabulary(content: bytes) -> Vocabulary:
    """Build a ``Vocabulary`` from tokenizer JSON, caching it per Python process."""
    return Vocabulary(content)


def _broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    content = broadcast_file(spark, path)
    _require_byte_level(json.loads(content.value))
    return content


def _spelling(token: str) -> bytes:
    return (
        bytes(map(BYTE_OF_SYMBOL.get, token))
        if BYTE_OF_SYMBOL.keys() >= set(token)
        else token.encode()
    )


def _require_byte_level(spec: dict) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and BYTE_OF_SYMBOL.keys() <= model["vocab"].keys()
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and len({token["normalized"] for token in added_tokens}) <= 1
    )
    if not is_supported:
        raise ValueError(
            "only a plain byte-level BPE is supported: no normaliser, word marks, dropout or stripping"
        )
