"""Locate tokenizer files, broadcast them to executors, and encode text with Hugging Face ``tokenizers`` models."""

from __future__ import annotations

import json
import os
from contextlib import suppress
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from firstdose.sources.workspace import ship_package

MAX_FILE_BYTES = 64 << 20

# Regex the byte-level pre-tokenizer uses to split text before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
BYTE_OF_SYMBOL = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file so executors do not need a local copy."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has over {MAX_FILE_BYTES} bytes, too many for a vocabulary"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class Encoder:
    """Encodes text to the same ids as the ``tokenizers`` library, with no added special tokens, truncation or padding.

    Plain byte-level BPE models run on tiktoken, which produces the same ids several times faster.
    """

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._fast = self._as_ranks(json.loads(self._tokenizer.to_str()))

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` as a uint32 array."""
        if self._fast is not None:
            # tiktoken's regex engine fails on runs of about a million spaces; fall back to tokenizers in that case.
            with suppress(ValueError):
                return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _as_ranks(self, spec: dict) -> tiktoken.Encoding | None:
        """Convert the tokenizer to an equivalent tiktoken encoding, or return None if there is none.

        tiktoken merges the pair that forms the lowest token id. This is equivalent to applying the merge list,
        provided that ids follow merge order and that each token's text encodes to that single token.
        """
        if not _is_plain_byte_level(spec):
            return None
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = {
            token: token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in special
        }
        merge_ids = [vocab[left + right] for left, right in spec["model"]["merges"]]
        byte_map = BYTE_OF_SYMBOL
        tokenize = self._tokenizer.model.tokenize
        if (
            merge_ids != sorted(set(merge_ids))
            or byte_map.keys() - vocab.keys()
            or any(len(tokenize(token)) > 1 for token in vocab)
        ):
            return None
        ranks = {
            bytes(map(byte_map.__getitem__, token)): token_id
            for token, token_id in vocab.items()
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=special,
        )


@lru_cache(maxsize=2)
def load_encoder(content: bytes) -> Encoder:
    """Return the ``Encoder`` for a tokenizer file's content, cached per Python worker."""
    return Encoder(content)


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    return (
        spec["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex"),
        )
        == ("ByteLevel", False, True)
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and len(spec["added_tokens"]) <= 1
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
