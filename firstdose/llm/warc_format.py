"""The WARC 1.1 web archive format: serialize records and recover the valid ones from a corrupt file."""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, islice

ReadAt = Callable[[int, int], bytes]
"""A positional read taking ``(n_bytes, offset)``. Returns fewer bytes at EOF."""

SEPARATOR = b"\r\n\r\n"
EMPTY_MEMBER = zlib.compress(b"", wbits=31)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*([^\r\n]*)")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_CHECKED_DIGESTS = ("md5", "sha1", "sha256")
_CHUNK_BYTES = 1 << 14
_SMALL_MEMBER_BYTES = 1 << 22
_NO_RECORD_MESSAGE = "no record starts here"


class CorruptRecordError(ValueError):
    """Raised when a record or gzip member fails validation."""


@dataclass(frozen=True)
class Record:
    """A validated record. ``offset`` and ``length`` refer to the enclosing gzip member, if there is one."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without the HTTP headers, if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(SEPARATOR)[2] if is_http else self.block

    @property
    def has_checked_digest(self) -> bool:
        """Whether the record declares a block digest with an algorithm that the reader verifies."""
        return (
            self.fields.get("warc-block-digest", "").strip().lower().partition(":")[0]
            in _CHECKED_DIGESTS
        )


@dataclass(frozen=True)
class Gap:
    """A byte range that yields no valid record, with its first validation error."""

    offset: int
    length: int
    problem: str


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the usual format in WARC files."""
    return b32encode(hashlib.sha1(content, usedforsecurity=False).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its length and block digest. Null fields are omitted and line breaks escaped."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    )
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in ("WARC/1.1", *lines)
    )
    return b"".join((header.encode(), SEPARATOR, block, SEPARATOR))


def make_bytes_reader(content: bytes | memoryview) -> ReadAt:
    """Return a ``ReadAt`` over an in-memory buffer."""
    return lambda n_bytes, offset: bytes(content[offset : offset + n_bytes])


def recover_records(
    read: ReadAt,
    size: int,
    max_record_bytes: int,
    *,
    gzip: bool = True,
    advance: ReadAt | None = None,
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped file, and gaps covering all remaining bytes.

    After a validation error, the scan for the next member or version line resumes one byte later, because the corrupt
    record's length cannot be trusted. Consecutive failures are merged into one gap. A multi-record member, such as a
    file gzipped as a whole, may be any size; if it is corrupt or truncated, it is reported as a gap in addition to its
    valid records. A record larger than ``max_record_bytes`` is treated as corrupt, which bounds the memory used by a
    bad length or a decompression bomb without losing other records.

    If given, ``advance`` is used for the scan's reads. No later read starts before an offset passed to it.
    """
    offset, gap = 0, None
    while offset < size:
        try:
            if gzip and read(len(_GZIP_MAGIC), offset) == _GZIP_MAGIC:
                entries, length, problem = _read_member(read, offset, max_record_bytes)
            else:
                record = _read_record(read, offset, max_record_bytes)
                entries, length, problem = [record], record.length, None
        except CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_start(advance or read, offset + 1, size)
            continue
        if gap:
            yield replace(gap, length=offset - gap.offset)
        yield from entries
        offset, gap = offset + length, Gap(offset, 0, problem) if problem else None
    if gap:
        yield replace(gap, length=size - gap.offset)


def _find_next_start(read: ReadAt, offset: int, size: int) -> int:
    for chunk_offset in range(offset, size, _CHUNK_BYTES):
        match = _RECORD_START.search(
            read(_CHUNK_BYTES + _MAX_START_MARKER_BYTES, chunk_offset)
        )
        if match:
            return chunk_offset + match.start()
    return size


class _GzipMember:
    """A gzip member, decompressed once to find its ``end`` offset, uncompressed ``size`` and any ``problem``.

    A small member's content is cached from that pass. A large one is decompressed again as its records are read.
    """

    def __init__(self, read: ReadAt, offset: int) -> None:
        self.end = offset
        self.size = 0
        self.problem = None
        cached_chunks, n_chunks = [], 0
        try:
            for chunk, end in _inflate(read, offset):
                self.end, self.size, n_chunks = (
                    end,
                    self.size + len(chunk),
                    n_chunks + 1,
                )
                if self.size <= _SMALL_MEMBER_BYTES:
                    cached_chunks.append(chunk)
        except CorruptRecordError as error:
            self.problem = str(error)
        streamed_chunks = (
            chunk for chunk, _ in islice(_inflate(read, offset), n_chunks)
        )
        self._pieces = (
            iter(cached_chunks) if len(cached_chunks) == n_chunks else streamed_chunks
        )

    def entries(self, max_bytes: int) -> Iterator[Record | Gap]:
        """Yield the records and gaps in the decompressed content, buffering only the record being parsed."""
        buffer, buffer_start = bytearray(), 0

        def read(n_bytes: int, offset: int) -> bytes:
            position = offset - buffer_start
            while (
                len(buffer) < position + n_bytes
                and (chunk := next(self._pieces, None)) is not None
            ):
                buffer.extend(chunk)
            return bytes(memoryview(buffer)[position : position + n_bytes])

        def advance(n_bytes: int, offset: int) -> bytes:
            nonlocal buffer_start
            data = read(n_bytes, offset)
            del buffer[: offset - buffer_start]
            buffer_start = offset
            return data

        for entry in recover_records(
            read, self.size, max_bytes, gzip=False, advance=advance
        ):
            if isinstance(entry, Record):
                advance(0, entry.offset + entry.length)
            elif entry.length > max_bytes and entry.problem == _NO_RECORD_MESSAGE:
                entry = replace(entry, problem="gzip member is too large")
            yield entry


def _inflate(read: ReadAt, offset: int) -> Iterator[tuple[bytes, int]]:
    """Yield a member's decompressed chunks, each with the file offset reached so far.

    zlib returns no output for a chunk that fails. Such a chunk is retried with progressively smaller reads, which
    recovers everything before the corrupt byte regardless of chunk boundaries.
    """
    decompressor = zlib.decompressobj(wbits=31)
    chunk_size = _CHUNK_BYTES
    while not decompressor.eof:
        chunk = read(chunk_size, offset)
        saved_state = decompressor.copy()
        if not chunk:
            raise CorruptRecordError("gzip member is cut short")
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error as error:
            if len(chunk) == 1:
                raise CorruptRecordError("gzip member is corrupt") from error
            decompressor, chunk_size = saved_state, len(chunk) // 2
            continue
        offset += len(chunk) - len(decompressor.unused_data)
        yield decompressed, offset


def _read_member(
    read: ReadAt, offset: int, max_bytes: int
) -> tuple[Iterable[Record | Gap], int, str | None]:
    """Return a gzip member's entries, length and decompression error, if any.

    If a corrupt member contains a single record, that record is assumed corrupt unless it has a verified block digest.
    """
    member = _GzipMember(read, offset)
    entry_iter = member.entries(max_bytes)
    # Gaps are never consecutive, so a lookahead of four entries is enough to detect a second record.
    lookahead = list(islice(entry_iter, 4))
    records = [entry for entry in lookahead if isinstance(entry, Record)]
    if not records or (
        member.problem and len(records) == 1 and not records[0].has_checked_digest
    ):
        raise CorruptRecordError(
            member.problem
            or (lookahead[0].problem if lookahead else "gzip member is empty")
        )
    entries, end = chain(lookahead, entry_iter), member.end
    if member.problem:
        entries, end = (
            entry for entry in entries if isinstance(entry, Record)
        ), _find_next_valid_member(read, offset, end)
    elif read(len(EMPTY_MEMBER), end) == EMPTY_MEMBER:
        end += len(EMPTY_MEMBER)
    return (
        (replace(entry, offset=offset, length=end - offset) for entry in entries),
        end - offset,
        member.problem,
    )


def _find_next_valid_member(read: ReadAt, offset: int, end: int) -> int:
    """Return the offset of the next valid gzip member, or ``end`` if none starts before it.

    Decompressing a truncated member can overrun into the members that follow it.
    """
    while (offset := _find_next_start(read, offset + 1, end)) < end:
        if _GzipMember(read, offset).problem is None:
            return offset
    return end


def _read_record(read: ReadAt, offset: int, max_bytes: int) -> Record:
    header = _read_header(read, offset, max_bytes)
    fields = _parse_fields(header)
    block_offset = offset + len(header) + len(SEPARATOR)
    n_bytes = int(fields["content-length"])
    if n_bytes > max_bytes:
        raise CorruptRecordError("record is too large")
    if read(len(SEPARATOR), block_offset + n_bytes) != SEPARATOR:
        raise CorruptRecordError("record does not end where its length says")
    record = Record(
        offset,
        block_offset + n_bytes + len(SEPARATOR) - offset,
        fields,
        read(n_bytes, block_offset),
    )
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], record.block)
    return record


def _read_header(read: ReadAt, offset: int, max_bytes: int) -> bytes:
    """Read a header of up to the maximum record size, failing early if it runs into the next version line."""
    if not _VERSION_LINE.match(read(_MAX_START_MARKER_BYTES, offset)):
        raise CorruptRecordError(_NO_RECORD_MESSAGE)
    n_bytes = 1 << 10
    while True:
        header, separator, _ = read(n_bytes, offset).partition(SEPARATOR)
        if separator:
            return header
        if len(header) < n_bytes or n_bytes >= max_bytes or b"\r\nWARC/" in header:
            raise CorruptRecordError("header has no end")
        n_bytes = min(4 * n_bytes, max_bytes)


def _parse_fields(head: bytes) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. A duplicate required field indicates two concatenated headers."""
    fields: dict[str, str] = {}
    fields_text = head.decode(errors="replace").partition("\r\n")[2]
    for line in re.sub(r"\r\n[ \t]+", " ", fields_text).split("\r\n"):
        match = _FIELD.fullmatch(line)
        if not match or (
            match[1].lower() in fields and match[1].lower() in _REQUIRED_FIELDS
        ):
            raise CorruptRecordError("header is malformed")
        fields[match[1].lower()] = match[2]
    if _REQUIRED_FIELDS - fields.keys() or not re.fullmatch(
        r"[0-9]{1,18} *", fields["content-length"]
    ):
        raise CorruptRecordError("header lacks a required field")
    return fields


def _check_digest(expected_digest: str, content: bytes) -> None:
    algorithm, _, value = expected_digest.strip().lower().partition(":")
    if algorithm in _CHECKED_DIGESTS:
        digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
        if value != digest.hex() and value.rstrip("=") != b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("block does not match its digest")
