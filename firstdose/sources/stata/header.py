"""Read and write ``.dta`` file metadata: the variable descriptors before the records and the value labels after them."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from os import SEEK_CUR, SEEK_END
from typing import BinaryIO, NamedTuple

import numpy as np

from firstdose.functions.labels import Labels

# Storage type codes. Codes 1 to MAX_FIXED_STRING_BYTES denote fixed-width strings of that many bytes.
MAX_FIXED_STRING_BYTES = 2045
LONG_TEXT = 32768
DOUBLE = 65526
FLOAT = 65527
LONG = 65528
INT = 65529
BYTE = 65530
_NUMPY_TYPES = {
    LONG_TEXT: "u8",
    DOUBLE: "f8",
    FLOAT: "f4",
    LONG: "i4",
    INT: "i2",
    BYTE: "i1",
}

# Valid range of each integer type. Larger values are reserved for the missing value codes: '.', then '.a' to '.z'.
INTEGER_RANGES = {
    BYTE: range(-127, 101),
    INT: range(-32_767, 32_741),
    LONG: range(-2_147_483_647, 2_147_483_621),
}

# Format limits, field widths, and reserved words that Stata rejects as variable names.
_MAX_VARIABLES = 32_767
_MAX_LABEL_CHARACTERS = 80
_MAX_CODES = 65_536
_MAX_CODE_TEXT_BYTES = 32_000
_NAME_BYTES = 129
_FORMAT_BYTES = 57
_LABEL_BYTES = 321
_RESERVED_NAME_PATTERN = r"_all|_b|byte|_coef|_cons|double|float|if|in|int|long|_n|_N|_pi|_pred|_rc|_se|_skip|str\d+|strL|using|with"

_OPENING = b"<stata_dta><header><release>%d</release><byteorder>"
_CLOSING = b"</stata_dta>"


class StataError(ValueError):
    """Raised for a truncated, corrupt or unsupported file, or for data that the Stata format cannot represent."""


class ReleaseLayout(NamedTuple):
    """Release-specific layout: the ``struct`` format codes of three header counts, and field widths."""

    n_variables: str
    n_rows: str
    title_length: str
    name_bytes: int
    format_bytes: int
    label_bytes: int
    column_bits: int
    is_unicode: bool


# Stata 8 to 12 use untagged sections and one-byte numeric type codes. Later releases wrap sections in XML-style tags.
_UNTAGGED_RELEASES = {
    113: ReleaseLayout("H", "I", "", 33, 12, 81, 0, False),
    114: ReleaseLayout("H", "I", "", 33, 49, 81, 0, False),
    115: ReleaseLayout("H", "I", "", 33, 49, 81, 0, False),
}
_UNTAGGED_TYPES = {251: BYTE, 252: INT, 253: LONG, 254: FLOAT, 255: DOUBLE} | {
    width: width for width in range(1, 245)
}
_TAGGED_RELEASES = {
    117: ReleaseLayout("H", "I", "B", 33, 49, 81, 32, False),
    118: ReleaseLayout(
        "H", "Q", "H", _NAME_BYTES, _FORMAT_BYTES, _LABEL_BYTES, 16, True
    ),
    119: ReleaseLayout(
        "I", "Q", "H", _NAME_BYTES, _FORMAT_BYTES, _LABEL_BYTES, 24, True
    ),
}


@dataclass(frozen=True)
class Variable:
    """Metadata for one column. Only the ``display`` format distinguishes dates from other numeric values."""

    name: str
    storage: int
    display: str
    labels: Labels = field(default_factory=Labels)

    @property
    def is_text(self) -> bool:
        """Whether the variable is a fixed-width string or a long string (strL)."""
        return self.storage <= LONG_TEXT


@dataclass(frozen=True)
class Header:
    """Parsed file metadata. ``n_rows`` records start at ``records_at``; ``long_texts`` is the strL byte range."""

    release: ReleaseLayout
    byte_order: str
    encoding: str
    variables: Sequence[Variable]
    n_rows: int
    records_at: int
    long_texts: range


def record_type(variables: Sequence[Variable], byte_order: str = "<") -> np.dtype:
    """Return the NumPy structured dtype of one record."""
    return np.dtype(
        [
            (v.name, byte_order + _NUMPY_TYPES.get(v.storage, f"S{v.storage}"))
            for v in variables
        ]
    )


def read_header(file: BinaryIO, path: str, code_page: str | None = None) -> Header:
    """Parse everything except the records and strLs, validating that each section is at its expected offset."""
    file.seek(0, SEEK_END)
    size = file.tell()
    file.seek(0)
    signature = file.read(len(_OPENING % 118))
    for version, release in _TAGGED_RELEASES.items():
        if signature == _OPENING % version:
            byte_order = {b"LSF": "<", b"MSF": ">"}.get(file.read(3))
            file.seek(-len(_CLOSING), SEEK_END)
            if file.read() != _CLOSING or byte_order is None:
                raise StataError(f"{path} is truncated or damaged")
            file.seek(len(signature) + 3)
            return _read_tagged_header(
                _Cursor(
                    file,
                    path,
                    release,
                    byte_order,
                    _resolve_encoding(release, code_page, path),
                    size,
                )
            )
    for version, release in _UNTAGGED_RELEASES.items():
        if byte_order := {bytes([version, 1, 1]): ">", bytes([version, 2, 1]): "<"}.get(
            signature[:3]
        ):
            file.seek(0)
            return _read_untagged_header(
                _Cursor(
                    file,
                    path,
                    release,
                    byte_order,
                    _resolve_encoding(release, code_page, path),
                    size,
                )
            )
    raise StataError(f"{path} is not a Stata file of release 113 to 119")


def validate_variables(variables: Sequence[Variable]) -> None:
    """Raise ``StataError`` unless the variable names and labels can be stored losslessly."""
    if (
        not 0
        < len({variable.name for variable in variables})
        == len(variables)
        <= _MAX_VARIABLES
    ):
        raise StataError(
            f"a Stata file needs from 1 to {_MAX_VARIABLES} columns with distinct names"
        )
    for variable in variables:
        name, variable_label, value_labels = (
            variable.name,
            variable.labels.variable or "",
            variable.labels.values,
        )
        violations = {
            "its name": not re.fullmatch(r"[^\W\d]\w{0,31}", name)
            or re.fullmatch(_RESERVED_NAME_PATTERN, name),
            "its variable label": len(variable_label) > _MAX_LABEL_CHARACTERS
            or "\0" in variable_label,
            "value labels on text": variable.is_text and value_labels,
            "its value labels": len(value_labels) > _MAX_CODES
            or any(
                "\0" in label or len(label.encode()) > _MAX_CODE_TEXT_BYTES
                for label in value_labels.values()
            ),
        }
        for description, is_violated in violations.items():
            if is_violated:
                raise StataError(
                    f"column '{name}': the Stata format cannot hold {description}"
                )


def iter_file_chunks(
    variables: Sequence[Variable],
    n_rows: int,
    records: Iterable[bytes],
    strl_size: int,
    strls: Iterable[bytes],
) -> Iterator[bytes]:
    """Yield a complete file as byte chunks. Sizes are passed up front so the file can be written without seeking."""
    count = len(variables)
    metadata_sections = [
        _encode_section(
            b"variable_types",
            struct.pack(f"<{count}H", *(v.storage for v in variables)),
        ),
        _encode_section(
            b"varnames", _encode_fixed_width((v.name for v in variables), _NAME_BYTES)
        ),
        _encode_section(b"sortlist", bytes(2 * (count + 1))),
        _encode_section(
            b"formats",
            _encode_fixed_width((v.display for v in variables), _FORMAT_BYTES),
        ),
        _encode_section(
            b"value_label_names",
            _encode_fixed_width(
                (v.name if v.labels.values else "" for v in variables), _NAME_BYTES
            ),
        ),
        _encode_section(
            b"variable_labels",
            _encode_fixed_width(
                (v.labels.variable or "" for v in variables), _LABEL_BYTES
            ),
        ),
        _encode_section(b"characteristics", b""),
    ]
    value_labels = _encode_section(
        b"value_labels",
        b"".join(_encode_label_set(v) for v in variables if v.labels.values),
    )
    header = b"".join(
        [
            _OPENING % 118 + b"LSF</byteorder>",
            _encode_section(b"K", struct.pack("<H", count))
            + _encode_section(b"N", struct.pack("<Q", n_rows)),
            _encode_section(b"label", bytes(2))
            + _encode_section(b"timestamp", bytes(1))
            + b"</header>",
        ]
    )
    section_sizes = [
        len(header),
        len(_encode_section(b"map", bytes(14 * 8))),
        *map(len, metadata_sections),
        len(b"<data></data>") + n_rows * record_type(variables).itemsize,
        len(b"<strls></strls>") + strl_size,
        len(value_labels),
        len(_CLOSING),
    ]
    yield b"".join(
        [
            header,
            _encode_section(b"map", struct.pack("<14Q", 0, *accumulate(section_sizes))),
            *metadata_sections,
            b"<data>",
        ]
    )
    yield from records
    yield b"</data><strls>"
    yield from strls
    yield b"</strls>" + value_labels + _CLOSING


@dataclass(frozen=True)
class _Cursor:
    """Binary reader that validates the expected tag before reading each value."""

    file: BinaryIO
    path: str
    release: ReleaseLayout
    byte_order: str
    encoding: str
    size: int

    def move_to(self, offset: int) -> None:
        self.file.seek(min(max(offset, 0), self.size))

    def expect(self, tag: bytes, n_bytes: int = 0) -> bytes:
        if self.file.read(len(tag)) != tag or self.file.tell() + n_bytes > self.size:
            raise StataError(
                f"{self.path} is truncated or damaged near byte {self.file.tell()}"
            )
        return self.file.read(n_bytes)

    def numbers(self, tag: bytes, struct_format: str) -> tuple[int, ...]:
        unpacker = struct.Struct(self.byte_order + struct_format)
        return unpacker.unpack(self.expect(tag, unpacker.size))

    def texts(self, tag: bytes, count: int, width: int) -> list[str]:
        content = self.expect(tag, count * width)
        return [
            self.text(content[start : start + width])
            for start in range(0, len(content), width)
        ]

    def text(self, content: bytes) -> str:
        return content.partition(b"\0")[0].decode(self.encoding, errors="replace")

    def skip(self, tag: bytes, length_format: str) -> None:
        (length,) = self.numbers(tag, length_format)
        self.move_to(self.file.tell() + length)

    def entries(self, name: bytes) -> Iterator[None]:
        while (next_tag := self.file.read(len(name) + 2)) == b"<%b>" % name:
            yield
            self.expect(b"</%b>" % name)
        self.file.seek(-len(next_tag), SEEK_CUR)


def _resolve_encoding(release: ReleaseLayout, code_page: str | None, path: str) -> str:
    """Return UTF-8 for Unicode releases, and require an explicit ``code_page`` otherwise.

    Older files do not declare their encoding, and a wrong guess would silently corrupt values and labels.
    """
    if not release.is_unicode and code_page is None:
        raise StataError(
            f"{path} is not a Stata file of release 118 or 119; name its code page, like cp1252"
        )
    return "utf-8" if release.is_unicode else code_page


def _read_tagged_header(cursor: _Cursor) -> Header:
    release, file = cursor.release, cursor.file
    (n_variables,) = cursor.numbers(b"</byteorder><K>", release.n_variables)
    (n_rows,) = cursor.numbers(b"</K><N>", release.n_rows)
    cursor.skip(b"</N><label>", release.title_length)
    cursor.skip(b"</label><timestamp>", "B")
    labels_offset = cursor.numbers(b"</timestamp></header><map>", "14Q")[11]
    storage_types = cursor.numbers(b"</map><variable_types>", f"{n_variables}H")
    names = cursor.texts(
        b"</variable_types><varnames>", n_variables, release.name_bytes
    )
    cursor.numbers(b"</varnames><sortlist>", f"{n_variables + 1}{release.n_variables}")
    formats = cursor.texts(b"</sortlist><formats>", n_variables, release.format_bytes)
    label_set_names = cursor.texts(
        b"</formats><value_label_names>", n_variables, release.name_bytes
    )
    variable_labels = cursor.texts(
        b"</value_label_names><variable_labels>", n_variables, release.label_bytes
    )
    cursor.expect(b"</variable_labels><characteristics>")
    for _ in cursor.entries(b"ch"):
        cursor.skip(b"", "I")
    cursor.expect(b"</characteristics><data>")
    records_offset = file.tell()
    cursor.move_to(
        records_offset + n_rows * _compute_record_size(storage_types, cursor.path)
    )
    cursor.expect(b"</data><strls>")
    strl_range = range(file.tell(), labels_offset - len(b"</strls>"))
    cursor.move_to(strl_range.stop)
    cursor.expect(b"</strls><value_labels>")
    value_labels = dict(_read_label_set(cursor) for _ in cursor.entries(b"lbl"))
    cursor.expect(b"</value_labels>")
    variables = list(
        map(
            Variable,
            names,
            storage_types,
            formats,
            _build_labels(variable_labels, label_set_names, value_labels),
        )
    )
    return Header(
        release,
        cursor.byte_order,
        cursor.encoding,
        variables,
        n_rows,
        records_offset,
        strl_range,
    )


def _read_untagged_header(cursor: _Cursor) -> Header:
    """Parse the metadata of an untagged file (releases 113 to 115).

    These files have no end marker, so truncation exactly at the start of a value label set cannot be detected.
    """
    release, file = cursor.release, cursor.file
    n_variables, n_rows = cursor.numbers(
        b"", f"4x{release.n_variables}{release.n_rows}{release.label_bytes}x18x"
    )
    storage_types = [
        _UNTAGGED_TYPES.get(code, 0) for code in cursor.numbers(b"", f"{n_variables}B")
    ]
    names = cursor.texts(b"", n_variables, release.name_bytes)
    cursor.numbers(b"", f"{n_variables + 1}{release.n_variables}")
    widths = release.format_bytes, release.name_bytes, release.label_bytes
    formats, label_set_names, variable_labels = (
        cursor.texts(b"", n_variables, width) for width in widths
    )
    while any(expansion_header := cursor.numbers(b"", "BI")):
        cursor.move_to(file.tell() + expansion_header[1])
    records_offset = file.tell()
    labels_offset = records_offset + n_rows * _compute_record_size(
        storage_types, cursor.path
    )
    if labels_offset > cursor.size:
        raise StataError(f"{cursor.path} is truncated or damaged")
    cursor.move_to(labels_offset)
    value_labels = dict(_read_label_set(cursor) for _ in iter(file.tell, cursor.size))
    variables = list(
        map(
            Variable,
            names,
            storage_types,
            formats,
            _build_labels(variable_labels, label_set_names, value_labels),
        )
    )
    return Header(
        release,
        cursor.byte_order,
        cursor.encoding,
        variables,
        n_rows,
        records_offset,
        range(0),
    )


def _compute_record_size(storage_types: Sequence[int], path: str) -> int:
    if not all(
        storage in _NUMPY_TYPES or 1 <= storage <= MAX_FIXED_STRING_BYTES
        for storage in storage_types
    ):
        raise StataError(f"{path} has a variable of an unknown type")
    return sum(
        np.dtype(_NUMPY_TYPES.get(storage, f"S{storage}")).itemsize
        for storage in storage_types
    )


def _build_labels(
    variable_labels: Sequence[str],
    label_set_names: Sequence[str],
    value_labels: dict[str, dict[int, str]],
) -> list[Labels]:
    return [
        Labels(label or None, value_labels.get(name, {}))
        for label, name in zip(variable_labels, label_set_names, strict=True)
    ]


def _read_label_set(cursor: _Cursor) -> tuple[str, dict[int, str]]:
    name, count, text_size = cursor.numbers(b"", f"4x{cursor.release.name_bytes}s3xII")
    offsets = cursor.numbers(b"", f"{count}I")
    codes = cursor.numbers(b"", f"{count}i")
    buffer = cursor.expect(b"", text_size) + b"\0"
    labels = (
        cursor.text(buffer[offset : buffer.find(b"\0", offset)]) for offset in offsets
    )
    return cursor.text(name), dict(zip(codes, labels, strict=True))


def _encode_label_set(variable: Variable) -> bytes:
    codes = sorted(variable.labels.values)
    labels = [variable.labels.values[code].encode() + b"\0" for code in codes]
    *offsets, text_size = accumulate(map(len, labels), initial=0)
    table = struct.pack(
        f"<II{len(codes)}I{len(codes)}i", len(codes), text_size, *offsets, *codes
    ) + b"".join(labels)
    return _encode_section(
        b"lbl",
        struct.pack(f"<I{_NAME_BYTES}s3x", len(table), variable.name.encode()) + table,
    )


def _encode_section(name: bytes, content: bytes) -> bytes:
    return b"<%b>%b</%b>" % (name, content, name)


def _encode_fixed_width(strings: Iterable[str], width: int) -> bytes:
    return b"".join(string.encode().ljust(width, b"\0") for string in strings)
