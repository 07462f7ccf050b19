"""Write web pages to WARC files and read them back, recovering the valid records from corrupt files.

The reader validates every gzip member and record. On failure it scans forward to the next valid member or version line
and quarantines the skipped bytes as a gap, so one corrupt byte loses a single record rather than the whole file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstdose.llm import warc_format
from firstdose.llm.expressions import text_or_empty
from firstdose.operators.joins import find_hot_keys_by_load, find_hot_keys, salted_join
from firstdose.sources.files import HadoopFolder, open_in_task
from firstdose.sources.workspace import is_broadcastable, materialize, ship_package
from firstdose.sources.writers import WholeFileWriter, append_with_data_source

FILE_BYTES = 48 << 20
MAX_RECORD_BYTES = 1 << 30
STREAM_ABOVE_BYTES = 64 << 20

_ENTRY_SCHEMA = (
    "path string, offset bigint, length bigint, problem string, record_type string, record_id string, url string, "
    "refers_to string, page_id string, fields map<string, string>, payload_bytes bigint, payload_digest string, "
    "payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_BATCH = 1 << 22
_MIN_BYTES_PER_ROW = 1 << 9
_GZIP_LEVEL = 3


@dataclass(frozen=True)
class Archives:
    """The parsed contents of a set of WARC files. ``entries`` has one row per valid record or gap."""

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records, with their location, header ``fields`` (the main ones also as columns) and ``payload``.

        ``payload_bytes`` and ``payload_digest`` are computed from the bytes stored in the record itself.
        """
        return self.entries.where("problem IS NULL").drop("problem")

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: ``path``, ``offset`` and ``length`` of the skipped bytes, and the ``problem``."""
        return self.entries.where("problem IS NOT NULL").select(
            "path", "offset", "length", "problem"
        )

    def stored(self, *, content: bool = True) -> Archives:
        """Materialize the entries to avoid rereading the files. ``content=False`` drops ``payload`` and ``fields``."""
        return Archives(
            materialize(
                self.entries if content else self.entries.drop("payload", "fields")
            )
        )

    def captures(self) -> DataFrame:
        """Return ``page_id``, ``url``, ``record_type`` and full payload size and digest for responses and revisits.

        A revisit takes its size and digest from the original response, whose page ID is in ``refers_to``. All three
        are null if that response is missing.
        """
        page_cols = ("page_id", "url", "record_type")
        payload_cols = ("payload_bytes", "payload_digest")
        responses, revisits = (
            self.records.where(col("record_type") == kind)
            for kind in ("response", "revisit")
        )
        originals = responses.groupBy("record_id").agg(
            F.min(struct("page_id", *payload_cols)).alias("original")
        )
        revisits = revisits.select(
            *page_cols, "offset", col("refers_to").alias("record_id")
        )
        hot_keys = find_hot_keys(revisits, "record_id")
        resolved = salted_join(
            revisits,
            originals,
            "record_id",
            hot_keys,
            struct("page_id", "offset"),
            "left",
        )
        original_cols = (
            *(f"original.{name}" for name in payload_cols),
            col("original.page_id").alias("refers_to"),
        )
        resolved = resolved.select(*page_cols, *original_cols)
        return resolved.unionByName(
            responses.select(*page_cols, *payload_cols), allowMissingColumns=True
        )


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    max_record_bytes: int = MAX_RECORD_BYTES,
    stream_above: int = STREAM_ABOVE_BYTES,
) -> Archives:
    """Read the plain or gzipped WARC files under ``path``, resuming at the next valid record after any corruption.

    Spark loads files of up to ``stream_above`` bytes whole. Larger ones are streamed through PyArrow's file systems,
    so a task holds one record at a time. An empty file yields no rows, and a non-WARC file yields a single gap.
    """
    ship_package(spark)
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for file_path, size, content in zip(*batch.columns, strict=True):
                with _open_reader(file_path.as_py(), size.as_py(), content) as read:
                    for entry in warc_format.recover_records(
                        read, size.as_py(), max_record_bytes
                    ):
                        rows.append(_entry_to_row(file_path.as_py(), entry))
                        n_bytes += _estimate_row_bytes(entry)
                        if n_bytes >= _BYTES_PER_BATCH:
                            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                            rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    small_files = files.where(col("length") <= stream_above).select(
        "path", "length", "content"
    )
    large_files = files.where(col("length") > stream_above).select(
        "path", "length", lit(None).cast("binary")
    )
    return Archives(small_files.union(large_files).mapInArrow(parse_files, schema))


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    gzip: bool = True,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as
    a response and the others as revisits of it. Null html becomes an empty payload, a null URL becomes ``about:blank``,
    and null IDs sort last. Duplicate rows produce duplicate records. Other columns are ignored, and empty input
    produces no archive.

    Each task rolls over to a new file once the current one reaches ``file_bytes``, and gives each file its final name
    itself. Task retries leave no duplicate files; see ``WholeFileWriter``.
    """
    if HadoopFolder(pages.sparkSession, path).names():
        raise FileExistsError(f"{path} is not a new folder")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    append_with_data_source(
        _WarcSink,
        _with_originals(pages, min_revisit_bytes),
        path,
        date=date,
        gzip=gzip,
        file_bytes=file_bytes,
    )


class _WarcSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def writer(self, schema: StructType, overwrite: bool) -> WholeFileWriter:
        suffix = ".warc.gz" if self.options["gzip"] == "true" else ".warc"
        return _WarcWriter(
            self.options["path"],
            suffix,
            self.options["date"],
            int(self.options["file_bytes"]),
        )


@dataclass
class _WarcWriter(WholeFileWriter):
    date: str
    file_bytes: int

    def files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[bytes]]:
        raw = (
            _format_page_record(self.date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        records = (
            map(partial(zlib.compress, level=_GZIP_LEVEL, wbits=31), raw)
            if "gz" in self.suffix
            else raw
        )

        def iter_file_records(first_record: bytes) -> Iterator[bytes]:
            n_bytes = 0
            for record in chain([first_record], records):
                yield record
                n_bytes += len(record)
                if n_bytes >= self.file_bytes:
                    return

        return map(iter_file_records, records)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload`` and, for revisits, the ``original`` page.

    Payloads are compared by SHA-256 because files with colliding SHA-1 hashes exist on the web.
    """
    url = make_valid_utf8(coalesce("url", lit("about:blank"))).alias("url")
    page = struct(isnull("page_id").alias("lacks_id"), "page_id", url).alias("page")
    df = pages.select(page, text_or_empty("html").cast("binary").alias("payload"))
    df = df.withColumn("payload_key", sha2("payload", 256))
    groups = df.where(length("payload") >= min_revisit_bytes).groupBy("payload_key")
    groups = groups.agg(F.min("page").alias("original"), count("*").alias("n_pages"))
    duplicates = materialize(groups.where("n_pages > 1"))
    if is_broadcastable(duplicates):
        df = df.join(broadcast(duplicates), "payload_key", "left")
    else:
        hot_keys = find_hot_keys_by_load(duplicates, "payload_key", col("n_pages"))
        df = salted_join(df, duplicates, "payload_key", hot_keys, col("page"), "left")
    original = when(col("original") != col("page"), col("original"))
    return df.select("page", "payload", "payload_key", original.alias("original"))


def _format_page_record(
    date: str, page: dict, payload: bytes, payload_key: str, original: dict | None
) -> bytes:
    def make_record_id(target: dict) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{target["url"]} {target["page_id"]} {date} {payload_key}').urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.format_record(
        fields, http_header.encode() + (b"" if original else payload)
    )


@contextmanager
def _open_reader(
    path: str, size: int, content: pa.BinaryScalar
) -> Iterator[warc_format.ReadAt]:
    if content.is_valid:
        yield warc_format.make_bytes_reader(memoryview(content.as_buffer()))
        return
    with open_in_task(path) as file:

        def read(n_bytes: int, offset: int) -> bytes:
            file.seek(min(offset, size))
            return file.read(n_bytes)

        yield read


def _estimate_row_bytes(entry: warc_format.Record | warc_format.Gap) -> int:
    if isinstance(entry, warc_format.Gap):
        return _MIN_BYTES_PER_ROW
    return (
        _MIN_BYTES_PER_ROW
        + len(entry.block)
        + sum(len(name) + len(value) for name, value in entry.fields.items())
    )


def _entry_to_row(path: str, entry: warc_format.Record | warc_format.Gap) -> dict:
    location = {"path": path, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, warc_format.Gap):
        return location | {"problem": entry.problem}
    payload = entry.payload
    return location | {
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "url": entry.fields.get("warc-target-uri"),
        "refers_to": entry.fields.get("warc-refers-to"),
        "page_id": entry.fields.get("page-id"),
        "fields": entry.fields,
        "payload_bytes": len(payload),
        "payload_digest": warc_format.sha1_base32(payload),
        "payload": payload,
    }
