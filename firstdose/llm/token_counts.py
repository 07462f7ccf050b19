"""Exact token counts for every prefix of a text, computed with dynamic programming.

Byte-pair encoding has a locality property: a sequence of pieces is the encoding of its text if and only if the same
holds for every adjacent pair. The last piece of a prefix is therefore the unique piece that ends there and is
compatible with the last piece of the text before it, and the prefix has one more token than that text. A single pass
thus gives the same counts as encoding each prefix separately. Counts are not monotonic, because an extra character
can complete a longer piece.

Once stored, the counts support truncation and token budget queries in plain SQL, without the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    least,
    lit,
    octet_length,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from firstdose.llm.batches import lengths_to_offsets, split_by_text_size
from firstdose.llm.expressions import text_or_empty
from firstdose.llm.vocabularies import broadcast_file

# SentencePiece replaces spaces with this marker and prepends one to every text.
_SPACE = "▁"
# A Unicode noncharacter. No piece contains it, so it prevents merges across it.
_BOUNDARY_SENTINEL = "\U0010ffff"
_PROBE_TEXT = "Counting  unlikeliest pre-fixes:\tthe ﬁnal 120 Äß中\U0001f9ee <s>\n "

_STEP_CACHE_SIZE = 1 << 19
_MIN_VECTORISED_RUNS = 16
_NONE = -1


def prefix_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 size ``n_bytes``, ``n_tokens`` and ``prefix_tokens`` array.

    ``prefix_tokens[n]`` (zero-based) is the token count of the first ``n`` code points, excluding BOS and EOS tokens.
    A null or empty text gives ``[0]``. ``model_path`` must be a SentencePiece BPE model with byte fallback and no
    normalisation; other models are rejected. Texts are not truncated, and duplicate rows are preserved.
    """
    model = broadcast_file(docs.sparkSession, model_path)
    _load_counter(model.value).check()

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            counts, offsets = _load_counter(model.value).count(
                batch["text"].to_pylist()
            )
            totals = pa.array(counts[offsets[1:] - 1], pa.int64())
            prefixes = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), counts)
            yield batch.drop_columns("text").append_column(
                "n_tokens", totals
            ).append_column("prefix_tokens", prefixes)

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("n_bytes", octet_length("text").cast("bigint"))
    return texts.mapInArrow(
        count_tokens,
        f"{texts.drop('text').schema.toDDL()}, n_tokens bigint, prefix_tokens array<int>",
    )


def tokens_in_prefix(prefix_tokens: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the full text if it is shorter."""
    return get(prefix_tokens, least(lit(n_chars), size(prefix_tokens) - 1).cast("int"))


def longest_prefix_within(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Return the code point length of the longest prefix within ``budget`` tokens, or null for a negative budget."""
    valid_lengths = transform(
        prefix_tokens, lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars)
    )
    full_text_fits = element_at(prefix_tokens, -1) <= budget
    return when(full_text_fits, size(prefix_tokens) - 1).otherwise(
        array_max(valid_lengths)
    )


class PrefixCounter:
    """Computes prefix token counts for one model using dynamic programming.

    Texts are split into independent runs, roughly words, between characters that are never adjacent in any piece. All
    runs in a batch advance in lockstep, one character at a time, so the work can be vectorised.
    """

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._spelling = [
            processor.id_to_piece(piece) for piece in range(len(processor))
        ]
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._pieces = {
            text: i
            for i, text in enumerate(self._spelling)
            if not any(check(i) for check in reserved_checks)
        }
        self._length = np.array([len(text) for text in self._spelling], np.int32)
        self._next_shorter = np.array(
            [_longest_suffix_id(text[1:], self._pieces) for text in self._spelling],
            np.int32,
        )
        self._neighbours = {
            pair
            for text in self._pieces
            for pair in zip(map(ord, text), map(ord, text[1:]))
        }
        # A stem is a prefix of a piece. The longest stem that is a suffix of a run determines which pieces end there.
        self._stem_spelling = sorted(
            {text[:end] for text in self._pieces for end in range(len(text) + 1)}
        )
        self._stems = {text: i for i, text in enumerate(self._stem_spelling)}
        self._longest_piece = np.array(
            [_longest_suffix_id(text, self._pieces) for text in self._stems], np.int32
        )
        self._next_stem = lru_cache(_STEP_CACHE_SIZE)(self._next_stem)
        self._fits = lru_cache(_STEP_CACHE_SIZE)(self._fits)

    def check(self) -> None:
        """Raise ``ValueError`` if the model does not support exact prefix counts."""
        expected = [
            len(self._model.encode(_PROBE_TEXT[:end]))
            for end in range(len(_PROBE_TEXT) + 1)
        ]
        all_chars_in_vocab = all(
            character in self._pieces for text in self._pieces for character in text
        )
        if not all_chars_in_vocab or self.count([_PROBE_TEXT])[0].tolist() != expected:
            raise ValueError(
                "prefix counts need a BPE model with byte fallback that does not normalise its input"
            )

    def count(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix token counts of all texts as one flat array, and the offsets that delimit each text."""
        offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        codes = np.frombuffer(
            "".join(" " + text for text in texts)
            .replace(" ", _SPACE)
            .encode("utf-32-le"),
            "<i4",
        )
        is_run_start = np.ones(len(codes), bool)
        is_run_start[1:] = _map_distinct_pairs(
            lambda *pair: pair not in self._neighbours, codes[:-1], codes[1:]
        )
        is_run_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        run_counts = self._count_runs(codes, starts)
        deltas = np.diff(run_counts, prepend=np.int32(0))
        deltas[starts] = run_counts[starts]
        deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1], dtype=np.int32)[
            :-1
        ]
        counts = np.cumsum(deltas, dtype=np.int32)
        counts[offsets[:-1]] = 0
        return counts, offsets

    def _count_runs(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return, for each character, the token count of its run up to and including that character."""
        ends = np.append(starts[1:], len(codes))
        last_piece = np.empty(len(codes), np.int32)
        counts = np.empty(len(codes), np.int32)
        stems = _map_distinct_pairs(
            self._next_stem, np.zeros_like(starts), codes[starts]
        )
        last_piece[starts] = self._longest_piece[stems]
        n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], codes[starts], "right")
        counts[starts] = np.where(last_piece[starts] == _NONE, n_bytes, 1)
        positions, depth = starts, 1
        while len(positions) > _MIN_VECTORISED_RUNS:
            active = positions + 1 < ends
            positions = positions[active] + 1
            ends = ends[active]
            depth = depth + 1
            stems = _map_distinct_pairs(
                self._next_stem, stems[active], codes[positions]
            )
            pending = positions
            pieces = self._longest_piece[stems]
            while len(pending):
                length = self._length[pieces]
                spans_run = length == depth
                prev_end = pending - length
                last_piece[pending], counts[pending] = pieces, np.where(
                    spans_run, 1, counts[prev_end] + 1
                )
                invalid = (
                    _map_distinct_pairs(
                        self._fits,
                        np.where(spans_run, _NONE, last_piece[prev_end]),
                        pieces,
                    )
                    == 0
                )
                pending = pending[invalid]
                pieces = self._next_shorter[pieces[invalid]]
        for pos, end, stem in zip(
            positions.tolist(), ends.tolist(), stems.tolist(), strict=True
        ):
            run = slice(pos + 1 - depth, end)
            self._finish_run(codes[run], last_piece[run], counts[run], depth, stem)
        return counts

    def _finish_run(
        self,
        codes: np.ndarray,
        last_piece: np.ndarray,
        counts: np.ndarray,
        start: int,
        stem: int,
    ) -> None:
        """Finish a run with a scalar loop, which is faster than vectorising when only a few long runs remain."""
        for pos in range(start, len(codes)):
            stem = self._next_stem(stem, codes.item(pos))
            piece = self._longest_piece.item(stem)
            prev_end = pos - self._length.item(piece)
            while not self._fits(
                last_piece.item(prev_end) if prev_end >= 0 else _NONE, piece
            ):
                piece = self._next_shorter.item(piece)
                prev_end = pos - self._length.item(piece)
            last_piece[pos], counts[pos] = piece, (
                counts.item(prev_end) + 1 if prev_end >= 0 else 1
            )

    def _next_stem(self, stem: int, code_point: int) -> int:
        return _longest_suffix_id(
            self._stem_spelling[stem] + chr(code_point), self._stems
        )

    def _fits(self, prev_piece: int, piece: int) -> bool:
        """Return whether the pair, or ``piece`` alone if it has no predecessor, round-trips through the tokenizer."""
        if piece == _NONE:
            raise ValueError(
                "no piece can end this prefix, so the model does not encode by merging pairs"
            )
        pieces = [piece] if prev_piece == _NONE else [prev_piece, piece]
        return (
            self._model.encode(
                _BOUNDARY_SENTINEL + "".join(self._spelling[i] for i in pieces)
            )[-len(pieces) :]
            == pieces
        )


@lru_cache(maxsize=2)
def _load_counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def _longest_suffix_id(text: str, vocab: dict[str, int]) -> int:
    """Return the id of the longest suffix of ``text`` in ``vocab``, or ``_NONE`` if there is no match."""
    return next(
        (
            vocab[text[start:]]
            for start in range(len(text) + 1)
            if text[start:] in vocab
        ),
        _NONE,
    )


def _map_distinct_pairs(
    func: Callable[[int, int], int], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply ``func`` element-wise to two arrays, calling it only once per distinct pair."""
    inverse, distinct = pd.factorize(
        np.stack((left, right), axis=1, dtype=np.int32).view(np.int64).ravel()
    )
    return np.fromiter(
        map(func, *distinct.view(np.int32).reshape(-1, 2).T.tolist()), np.int32
    )[inverse]
