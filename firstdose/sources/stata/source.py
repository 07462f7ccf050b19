"""The ``stata`` Spark data source. Tasks access files through PyArrow filesystems.

Records are fixed-width, so split offsets can be computed directly and each task reads only its own byte range. On
write, each task produces complete files, including labels, which a ``WholeFileWriter`` commits or aborts.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from firstdose.functions.labels import Labels
from firstdose.sources.files import ArrowFolder, open_in_task
from firstdose.sources.stata import long_texts, values
from firstdose.sources.stata.header import (
    BYTE,
    DOUBLE,
    FLOAT,
    INT,
    INTEGER_RANGES,
    LONG,
    LONG_TEXT,
    Header,
    StataError,
    Variable,
    validate_variables,
    iter_file_chunks,
    read_header,
    record_type,
)
from firstdose.sources.writers import WholeFileWriter, FileCommitMessage

SPLIT_BYTES = 128 << 20
FILE_BYTES = 128 << 20
ROW_NUMBER_COLUMN = "row_no"
TAG_COUNTS_SCHEMA = StructType(
    [StructField("column_name", StringType()), StructField("n_tagged", LongType())]
)

_BATCH_BYTES = 4 << 20

# Default storage type and display format for each Spark type. The ``storage`` option overrides the storage type.
DEFAULT_STORAGE = {
    "tinyint": (BYTE, "%8.0g"),
    "smallint": (INT, "%8.0g"),
    "int": (LONG, "%12.0g"),
    "bigint": (DOUBLE, "%20.0f"),
    "float": (FLOAT, "%9.0g"),
    "double": (DOUBLE, "%10.0g"),
    "date": (LONG, "%td"),
    "timestamp_ntz": (DOUBLE, "%tc"),
    "string": (LONG_TEXT, "%-24s"),
}


def tag_column(name: str) -> str:
    """Return the name of the string column holding the extended missing codes ('.a' to '.z') of a numeric column."""
    return f"{name}:tag"


class StataSource(DataSource):
    """Data source for Stata files, registered and configured by ``read_stata`` and ``write_stata``.

    Read options: ``files`` (JSON list) or a single ``path``, ``split_bytes``, ``tags`` (add each ``tag_column``),
    ``columns`` (JSON list of columns to decode), and ``code_page`` (for files before release 118). If the schema
    includes ``ROW_NUMBER_COLUMN`` but the files do not, it is populated with each row's position across the files.
    With ``count_tags``, the source returns per-partition counts in ``TAG_COUNTS_SCHEMA`` instead of data rows.

    Writes append to the ``path`` directory. Write options: ``storage`` (JSON), ``file_bytes`` and ``single_file``.
    """

    @classmethod
    def name(cls) -> str:
        return "stata"

    def schema(self) -> StructType:
        if self._is_set("count_tags"):
            return TAG_COUNTS_SCHEMA
        return read_file_schema(
            self._files()[0],
            self._is_set("tags"),
            self._columns(),
            self.options.get("code_page"),
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        split_bytes = int(self.options.get("split_bytes", SPLIT_BYTES))
        reader_cls = _TagCountReader if self._is_set("count_tags") else _StataReader
        return reader_cls(
            self._files(),
            schema,
            split_bytes,
            self._columns(),
            self.options.get("code_page"),
        )

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise StataError(
                "this source never deletes earlier files; write_stata replaces an export without that"
            )
        variables = schema_to_variables(
            schema, json.loads(self.options.get("storage", "{}"))
        )
        file_bytes = int(self.options.get("file_bytes", FILE_BYTES))
        return _StataWriter(
            self.options["path"],
            ".dta",
            variables,
            file_bytes,
            self._is_set("single_file"),
        )

    def _files(self) -> list[str]:
        return (
            json.loads(self.options["files"])
            if "files" in self.options
            else [self.options["path"]]
        )

    def _columns(self) -> list[str] | None:
        return json.loads(self.options.get("columns", "null"))

    def _is_set(self, option: str) -> bool:
        return self.options.get(option, "").lower() == "true"


def read_file_schema(
    path: str,
    include_tags: bool,
    columns: Sequence[str] | None = None,
    code_page: str | None = None,
) -> StructType:
    """Return a file's schema with label metadata, optionally restricted to ``columns``.

    ``include_tags`` appends a ``tag_column`` for each numeric column.
    """
    with open_in_task(path) as file:
        variables = _select_variables(read_header(file, path, code_page), columns)
    if missing := set(columns or ()) - {variable.name for variable in variables}:
        raise StataError(f"{path} has no variable {', '.join(sorted(missing))}")
    tag_fields = [
        StructField(tag_column(v.name), StringType())
        for v in variables
        if include_tags and not v.is_text
    ]
    return StructType([*map(_to_struct_field, variables), *tag_fields])


def schema_to_variables(
    schema: StructType, storage_types: Mapping[str, int]
) -> list[Variable]:
    """Convert a schema to Stata variables, skipping tag columns. Raise ``StataError`` if it cannot be represented."""
    tag_columns = set(map(tag_column, schema.names))
    variables = []
    for column in (column for column in schema if column.name not in tag_columns):
        type_name, labels = column.dataType.simpleString(), Labels.from_metadata(
            column.metadata
        )
        if type_name not in DEFAULT_STORAGE:
            raise StataError(
                f"column '{column.name}': the Stata format cannot hold values of type {type_name}"
            )
        # Codes above the valid range label missing values, so they are only allowed when the column has a tag column.
        code_limit = (
            2**31
            if tag_column(column.name) in schema.names
            else INTEGER_RANGES[LONG].stop
        )
        if not all(
            INTEGER_RANGES[LONG].start <= code < code_limit for code in labels.values
        ):
            raise StataError(
                f"column '{column.name}': the Stata format cannot hold its labelled codes"
            )
        default_storage, display_format = DEFAULT_STORAGE[type_name]
        variables.append(
            Variable(
                column.name,
                storage_types.get(column.name, default_storage),
                display_format,
                labels,
            )
        )
    validate_variables(variables)
    return variables


def estimate_rows_per_batch(variables: Sequence[Variable]) -> int | None:
    """Return the number of rows per ``_BATCH_BYTES``, or ``None`` if strL columns make the row size unpredictable."""
    if any(variable.storage == LONG_TEXT for variable in variables):
        return None
    return max(1, _BATCH_BYTES // record_type(variables).itemsize)


def _select_variables(header: Header, columns: Sequence[str] | None) -> list[Variable]:
    return [
        variable
        for variable in header.variables
        if not columns or variable.name in columns
    ]


def _to_struct_field(variable: Variable) -> StructField:
    data_type = from_arrow_type(values.arrow_type(variable), prefer_timestamp_ntz=True)
    return StructField(variable.name, data_type, metadata=variable.labels.metadata())


@dataclass
class _StataPartition(InputPartition):
    """One of ``n_splits`` evenly sized record ranges in a file, indexed by ``number``.

    If a file has only one partition, its task builds the strL index itself.
    """

    path: str
    number: int
    n_splits: int
    blocks: Sequence[long_texts.Block] | None
    n_earlier: int

    def batches(
        self, file: BinaryIO, header: Header
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row offset within the file and the records for each batch of about ``_BATCH_BYTES``."""
        dtype = record_type(header.variables, header.byte_order)
        batch_size = max(
            1,
            _BATCH_BYTES
            // (dtype.itemsize + len(header.long_texts) // max(header.n_rows, 1) + 1),
        )
        start_row, end_row = (
            header.n_rows * index // self.n_splits
            for index in (self.number, self.number + 1)
        )
        for start in range(start_row, end_row, batch_size):
            file.seek(header.records_at + start * dtype.itemsize)
            yield start, np.frombuffer(
                file.read(min(batch_size, end_row - start) * dtype.itemsize), dtype
            )


@dataclass
class _StataReader(DataSourceReader):
    files: Sequence[str]
    schema: StructType
    split_bytes: int
    columns: Sequence[str] | None
    code_page: str | None

    def partitions(self) -> list[_StataPartition]:
        partitions, row_offset = [], 0
        for path, size in ArrowFolder.sizes(self.files).items():
            n_splits, blocks, n_rows = 1, None, 0
            if size > self.split_bytes or ROW_NUMBER_COLUMN in self.schema.names:
                with open_in_task(path) as file:
                    header = read_header(file, path, self.code_page)
                    n_splits, n_rows = (
                        max(1, min(header.n_rows, math.ceil(size / self.split_bytes))),
                        header.n_rows,
                    )
                    blocks = self._index(file, header) if n_splits > 1 else None
            partitions += (
                _StataPartition(path, index, n_splits, blocks, row_offset)
                for index in range(n_splits)
            )
            row_offset += n_rows
        return partitions

    def read(self, partition: _StataPartition) -> Iterator[pa.RecordBatch]:
        with open_in_task(partition.path) as file:
            header = read_header(file, partition.path, self.code_page)
            blocks = (
                self._index(file, header)
                if partition.blocks is None
                else partition.blocks
            )
            file_fields = [
                _to_struct_field(variable)
                for variable in _select_variables(header, self.columns)
            ]
            file_columns = {column.name for column in file_fields}
            derived_columns = {
                ROW_NUMBER_COLUMN,
                *map(tag_column, file_columns),
            } - file_columns
            if [
                column for column in self.schema if column.name not in derived_columns
            ] != file_fields:
                raise StataError(
                    f"{partition.path} has other variables or labels than {self.files[0]}"
                )
            for start, records in partition.batches(file, header):
                row_numbers = {
                    ROW_NUMBER_COLUMN: partition.n_earlier
                    + start
                    + 1
                    + np.arange(len(records))
                }
                columns = row_numbers | dict(
                    self._decoded(file, header, blocks, records)
                )
                yield pa.record_batch(columns).select(self.schema.names)

    def _index(self, file: BinaryIO, header: Header) -> list[long_texts.Block]:
        has_strls = any(
            variable.storage == LONG_TEXT
            for variable in _select_variables(header, self.columns)
        )
        return long_texts.index_blocks(file, header) if has_strls else []

    def _decoded(
        self,
        file: BinaryIO,
        header: Header,
        blocks: Sequence[long_texts.Block],
        records: np.ndarray,
    ) -> Iterator[tuple[str, pa.Array]]:
        for variable in _select_variables(header, self.columns):
            name = variable.name
            raw_values = records[variable.name]
            if variable.storage == LONG_TEXT:
                yield name, long_texts.lookup_texts(file, raw_values, blocks, header)
            elif variable.is_text:
                yield name, values.decode_texts(raw_values, header.encoding)
            else:
                yield name, values.decode_numbers(variable, raw_values)
                if tag_column(name) in self.schema.names:
                    yield tag_column(name), values.decode_tags(variable, raw_values)


class _TagCountReader(_StataReader):
    def read(self, partition: _StataPartition) -> Iterator[tuple[str, int]]:
        counts = Counter()
        with open_in_task(partition.path) as file:
            header = read_header(file, partition.path, self.code_page)
            numeric_vars = [
                variable
                for variable in _select_variables(header, self.columns)
                if not variable.is_text
            ]
            for _, records in partition.batches(file, header):
                counts.update(
                    {
                        v.name: values.count_tags(v, records[v.name])
                        for v in numeric_vars
                    }
                )
        yield from counts.items()

    def _index(self, file: BinaryIO, header: Header) -> list[long_texts.Block]:
        return []


@dataclass
class _StataWriter(WholeFileWriter):
    variables: Sequence[Variable]
    file_bytes: int
    single_file: bool

    def commit(self, messages: list[FileCommitMessage]) -> None:
        part_paths = sorted(
            f"{self.path}/{name}" for message in messages for name in message.names
        )
        if not part_paths or (self.single_file and len(part_paths) > 1):
            name = f"table-{self.write_id}{self.suffix}"
            ArrowFolder(self.path).create(name, self._joined(part_paths))
            messages = [FileCommitMessage([name])]
        super().commit(messages)

    def files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable[bytes]]:
        """Yield each output file as chunks, buffering until ``file_bytes`` because the header needs the final sizes."""
        batch_size = max(
            1,
            min(_BATCH_BYTES, self.file_bytes) // record_type(self.variables).itemsize,
        )
        n_rows = 0
        record_buffer = bytearray()
        strl_buffer = bytearray()
        for batch in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            record_buffer += self._encoded(batch, n_rows, strl_buffer)
            n_rows += len(batch)
            if len(record_buffer) + len(strl_buffer) >= self.file_bytes:
                yield iter_file_chunks(
                    self.variables,
                    n_rows,
                    [record_buffer],
                    len(strl_buffer),
                    [strl_buffer],
                )
                n_rows = 0
                record_buffer = bytearray()
                strl_buffer = bytearray()
        if n_rows:
            yield iter_file_chunks(
                self.variables, n_rows, [record_buffer], len(strl_buffer), [strl_buffer]
            )

    def _encoded(
        self, batch: pa.RecordBatch, row_offset: int, strl_buffer: bytearray
    ) -> bytes:
        """Encode a batch as records and append its strLs, deduplicated per column, to ``strl_buffer``."""
        records = np.zeros(len(batch), record_type(self.variables))
        batch_strls = {}
        arrays = dict(zip(batch.schema.names, batch.columns, strict=True))
        for column_number, variable in enumerate(self.variables, 1):
            name = variable.name
            if variable.storage == LONG_TEXT:
                dict_array = values.checked_texts(
                    variable, arrays[name]
                ).dictionary_encode()
                indices = dict_array.indices.to_numpy()
                unique_values = dict_array.dictionary.to_pylist()
                first_rows = row_offset + 1 + np.unique(indices, return_index=True)[1]
                keys = np.where(
                    list(map(bool, unique_values)),
                    first_rows << long_texts.COLUMN_BITS | column_number,
                    0,
                )
                records[name] = keys[indices]
                batch_strls.update(zip(keys.tolist(), unique_values, strict=True))
            elif variable.is_text:
                records[name] = values.encode_texts(variable, arrays[name])
            else:
                records[name] = values.encode_numbers(
                    variable, arrays[name], arrays.get(tag_column(name))
                )
        strl_buffer += b"".join(
            long_texts.encode_entry(key, text)
            for key, text in sorted(batch_strls.items())
            if key
        )
        return records.tobytes()

    def _joined(self, part_paths: Sequence[str]) -> Iterator[bytes]:
        """Concatenate part files without decoding their values, adjusting strL keys by each part's row offset."""
        dtype = record_type(self.variables)
        batch_size = max(1, _BATCH_BYTES // dtype.itemsize)

        def iter_parts() -> Iterator[tuple[BinaryIO, Header, int]]:
            row_offset = 0
            for path in part_paths:
                with open_in_task(path) as file:
                    header = read_header(file, path)
                    yield file, header, row_offset << long_texts.COLUMN_BITS
                row_offset += header.n_rows

        def iter_record_chunks() -> Iterator[bytes]:
            for file, header, key_offset in iter_parts():
                file.seek(header.records_at)
                for start in range(0, header.n_rows, batch_size):
                    chunk = bytearray(
                        file.read(
                            min(batch_size, header.n_rows - start) * dtype.itemsize
                        )
                    )
                    for variable in self.variables:
                        if variable.storage == LONG_TEXT:
                            keys = np.frombuffer(chunk, dtype)[variable.name]
                            keys[keys != 0] += key_offset
                    yield chunk

        def iter_strl_entries() -> Iterator[bytes]:
            for file, header, key_offset in iter_parts():
                for key, length in long_texts.entries(file, header.long_texts, header):
                    yield long_texts.encode_entry(key + key_offset, file.read(length))

        sizes = [
            (0, 0),
            *((header.n_rows, len(header.long_texts)) for _, header, _ in iter_parts()),
        ]
        n_rows, strl_size = map(sum, zip(*sizes, strict=True))
        return iter_file_chunks(
            self.variables, n_rows, iter_record_chunks(), strl_size, iter_strl_entries()
        )
