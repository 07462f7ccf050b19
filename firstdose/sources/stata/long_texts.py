"""Read and write long strings (strLs), which a ``.dta`` file stores after its records.

A record stores only a key: the 1-based row and column of the string's first occurrence, or zero for an empty string.
Keys are packed as ``row << column_bits | column``; output files use ``COLUMN_BITS``.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from firstdose.sources.stata.header import Header, StataError
from firstdose.sources.stata.values import as_unicode

COLUMN_BITS = 16

# Entry header fields: marker, column, row, type (whether the payload is null-terminated), and payload length.
_ENTRY_HEADER_FORMAT = "3sI{row}BI"
_OUTPUT_ENTRY_HEADER = struct.Struct("<" + _ENTRY_HEADER_FORMAT.format(row="Q"))
_MARK, _ZERO_ENDED = b"GSO", 130

_MAX_BLOCKS = 4_096
_MIN_BLOCK_BYTES = 1 << 20


class Block(NamedTuple):
    """The byte range and min/max keys of a contiguous group of strL entries."""

    span: range
    lowest: int
    highest: int


def encode_entry(key: int, payload: bytes) -> bytes:
    """Serialize one string as a null-terminated strL entry."""
    row, column = divmod(key, 1 << COLUMN_BITS)
    return (
        _OUTPUT_ENTRY_HEADER.pack(_MARK, column, row, _ZERO_ENDED, len(payload) + 1)
        + payload
        + b"\0"
    )


def entries(
    file: BinaryIO, byte_range: range, header: Header
) -> Iterator[tuple[int, int]]:
    """Yield each entry's key and string length, with the file positioned at the payload. Reading it is optional."""
    entry_header = _get_entry_header_struct(header)
    offset = byte_range.start
    while offset < byte_range.stop:
        file.seek(offset)
        marker, column, row, entry_type, length = entry_header.unpack(
            file.read(entry_header.size)
        )
        offset += entry_header.size + length
        if marker != _MARK or offset > byte_range.stop:
            raise StataError(
                f"the file's long texts are damaged near byte {file.tell()}"
            )
        yield row << header.release.column_bits | column, max(
            length - (entry_type == _ZERO_ENDED), 0
        )


def index_blocks(file: BinaryIO, header: Header) -> list[Block]:
    """Build a sparse index that lets each task locate the strLs for its records. Only entry headers are parsed."""
    block_bytes = max(_MIN_BLOCK_BYTES, len(header.long_texts) // _MAX_BLOCKS)
    block_offsets = []
    key_bounds = []
    entry_header_size = _get_entry_header_struct(header).size
    for key, _ in entries(file, header.long_texts, header):
        offset = file.tell() - entry_header_size
        if not block_offsets or offset - block_offsets[-1] >= block_bytes:
            block_offsets.append(offset)
            key_bounds.append((key, key))
        key_bounds[-1] = min(key_bounds[-1][0], key), max(key_bounds[-1][1], key)
    byte_ranges = map(
        range, block_offsets, [*block_offsets[1:], header.long_texts.stop]
    )
    return [
        Block(byte_range, *bounds)
        for byte_range, bounds in zip(byte_ranges, key_bounds, strict=True)
    ]


def lookup_texts(
    file: BinaryIO, raw_keys: np.ndarray, blocks: Sequence[Block], header: Header
) -> pa.Array:
    """Resolve a column of strL keys to strings, scanning only blocks whose key range includes a requested key."""
    keys = raw_keys.astype(np.uint64)
    if header.byte_order == ">":
        keys = keys << header.release.column_bits | keys >> (
            64 - header.release.column_bits
        )
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    strls = {key: None if key else b"" for key in unique_keys.tolist()}
    for block in blocks:
        if unique_keys.searchsorted(np.uint64(block.lowest)) < unique_keys.searchsorted(
            np.uint64(block.highest), "right"
        ):
            strls |= {
                key: file.read(length)
                for key, length in entries(file, block.span, header)
                if key in strls
            }
    if None in strls.values():
        raise StataError("a record refers to a long text that the file lacks")
    return as_unicode(pa.array(strls.values(), pa.binary()), header.encoding).take(
        inverse_indices
    )


def _get_entry_header_struct(header: Header) -> struct.Struct:
    return struct.Struct(
        header.byte_order + _ENTRY_HEADER_FORMAT.format(row=header.release.n_rows)
    )
