"""Tests that WARC archives round-trip exactly and that corruption only loses the affected records.

The corrupted files are synthetic test data.
"""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc
from base64 import b32encode
from collections import Counter
from itertools import accumulate
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstdose.llm import queries, warc_format
from firstdose.llm.warc import read_archives, write_archives
from firstdose.llm.warc_format import (
    Gap,
    Record,
    format_record,
    make_bytes_reader,
    recover_records,
)
from firstdose.sources import workspace
from firstdose.sources.workspace import create_small_dataframe
from tests.llm.support import generate_text, read_rows

PAGES_SCHEMA = (
    "page_id bigint, url string, html string, payload string, original string"
)


def record(number: int, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return format_record(
        fields, generate_text(number, 80).encode() if block is None else block
    )


def salvage_entries(content: bytes, max_bytes: int = 1 << 20) -> list:
    return list(recover_records(make_bytes_reader(content), len(content), max_bytes))


def summarize_entries(content: bytes, max_bytes: int = 1 << 20) -> list:
    """Return the record number of each recovered record and the error message of each gap."""
    entries = salvage_entries(content, max_bytes)
    return [
        e.problem if isinstance(e, Gap) else int(e.fields["warc-record-id"][10:-1])
        for e in entries
    ]


def expected_captures(pages: list[tuple], min_bytes: int = 0) -> Counter:
    expected = Counter()
    for page_id, html in pages:
        payload = (html or "").encode()
        first_id = min(
            (
                n
                for n, other in pages
                if (other or "") == (html or "") and n is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None)
            if page_id == first_id or len(payload) < min_bytes
            else ("revisit", first_id)
        )
        expected[
            page_id,
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    return expected


@settings(deadline=None, database=None)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 700), st.binary(max_size=40))
def test_recovery_preserves_intact_records_and_accounts_for_all_bytes(
    zipped, relative_offset, n_deleted, garbage
):
    parts = [gzip.compress(record(n)) if zipped else record(n) for n in range(6)]
    original = b"".join(parts)
    bounds = [0, *accumulate(map(len, parts))]
    start = int(relative_offset * len(original))
    corrupted = original[:start] + garbage + original[start + n_deleted :]
    entries = salvage_entries(corrupted)
    # A record recovered from a corrupt gzip member shares its byte range with that member's gap.
    lengths = {entry.offset: entry.length for entry in entries}
    assert [*lengths, len(corrupted)] == [0, *accumulate(lengths.values())]
    blocks = {entry.block for entry in entries if isinstance(entry, Record)}
    intact = {
        generate_text(n, 80).encode()
        for n in range(6)
        if bounds[n + 1] <= start or bounds[n] >= start + n_deleted
    }
    assert intact <= blocks <= {generate_text(n, 80).encode() for n in range(6)}


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (
            record(1, b"block").replace(b"block", b"black"),
            "block does not match its digest",
        ),
        (
            record(1, b"block").replace(b"Length: 5", b"Length: 50"),
            "record does not end where its length says",
        ),
        (
            record(1, b"block").replace(b"Length: 5", b"Length: 99999999999"),
            "record is too large",
        ),
        (
            record(1).replace(b"WARC-Date", b"Some-Date"),
            "header lacks a required field",
        ),
        (record(1)[:25], "header is malformed"),
        (
            b"junk WARC/1.0\r\n \x1f\x8b\x08 " * 3 + bytes(40_000),
            "no record starts here",
        ),
        (
            gzip.compress(record(1).replace(b"Block-Digest", b"Remark"))[:-8]
            + bytes(8),
            "gzip member is corrupt",
        ),
        (gzip.compress(bytes(5 << 20)), "gzip member is too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failures_are_reported_with_byte_range(damaged, problem):
    content = record(0) + damaged + record(2) + gzip.compress(record(3))
    assert summarize_entries(content) == [0, problem, 2, 3]
    assert salvage_entries(content)[1] == Gap(len(record(0)), len(damaged), problem)


def test_handles_nested_records_whole_file_gzip_and_truncation():
    assert summarize_entries(record(0, record(5)) + record(1)) == [0, 1]
    assert summarize_entries(gzip.compress(record(0) + b"junk" + record(1))) == [
        0,
        "no record starts here",
        1,
    ]
    assert summarize_entries(
        gzip.compress(record(0)) + gzip.compress(record(1))[:50]
    ) == [0, "gzip member is cut short"]
    assert summarize_entries(b"") == []


@pytest.mark.parametrize("count", [1, 60, 100, 400])
def test_gzip_checksum_mismatch_is_reported_without_losing_records(count):
    content = gzip.compress(b"".join(map(record, range(count))))[:-8] + bytes(8)
    assert summarize_entries(content + record(900)) == [
        *range(count),
        "gzip member is corrupt",
        900,
    ]
    assert salvage_entries(content)[-1].length == len(content)


@settings(deadline=None, database=None, max_examples=40)
@given(st.floats(0, 1, exclude_max=True), st.integers(1, 255))
def test_recovery_is_independent_of_chunk_size(relative_offset, xor_mask):
    content = bytearray(
        gzip.compress(b"".join(map(record, range(60)))) + gzip.compress(record(60))
    )
    content[int(relative_offset * len(content))] ^= xor_mask
    expected = salvage_entries(bytes(content))
    for chunk_bytes in (7, 1_000, 1 << 20):
        with patch.object(warc_format, "_CHUNK_BYTES", chunk_bytes):
            assert salvage_entries(bytes(content)) == expected


def test_skips_only_oversized_record_and_accepts_long_header():
    content = b"".join(
        record(n, random.Random(n).randbytes(2 << 20) if n == 3 else None)
        for n in range(24)
    )
    assert (
        summarize_entries(gzip.compress(content))
        == summarize_entries(content)
        == [0, 1, 2, "record is too large", *range(4, 24)]
    )
    long_url_record = record(1).replace(
        b"WARC-Date", b"WARC-Target-URI: data:," + b"x" * (5 << 20) + b"\r\nWARC-Date"
    )
    assert summarize_entries(gzip.compress(long_url_record), 1 << 30) == [1]


def test_whole_file_gzip_is_streamed_with_bounded_memory():
    content = gzip.compress(
        b"".join(record(n, generate_text(n, 300).encode() * 20) for n in range(1500)), 1
    )
    tracemalloc.start()
    try:
        sizes = [
            len(entry.block)
            for entry in recover_records(
                make_bytes_reader(content), len(content), 1 << 20
            )
        ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(sizes) == 1500 and peak < sum(sizes) / 8


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("later", [[], [900, 901]])
def test_truncated_gzip_member_yields_leading_records_exactly_once(level, later):
    member = gzip.compress(b"".join(map(record, range(400))), level)
    truncated = member[: len(member) * 3 // 4]
    entries = salvage_entries(
        truncated + b"".join(gzip.compress(record(n)) for n in later)
    )
    record_numbers = [
        int(entry.fields["warc-record-id"][10:-1])
        for entry in entries
        if isinstance(entry, Record)
    ]
    n_leading = len(record_numbers) - len(later)
    assert n_leading > 200 and record_numbers == [*range(n_leading), *later]
    assert all(
        entry.block == generate_text(n, 80).encode()
        for n, entry in enumerate(entries[:n_leading])
    )
    gaps = [entry for entry in entries if isinstance(entry, Gap)]
    assert gaps[0].problem.startswith("gzip member is") and sum(
        gap.length for gap in gaps
    ) == len(truncated)


@pytest.mark.parametrize(
    ("zipped", "min_bytes", "broadcast_rows"), [(True, 0, 100), (False, 1, 0)]
)
def test_edge_case_pages_round_trip_exactly(
    spark, tmp_path, monkeypatch, zipped, min_bytes, broadcast_rows
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", broadcast_rows)
    warc_like = "é\x00\r\n\r\nWARC/1.1\r\n\r\n"
    large_html = "x" * (17 << 20)
    pages = [
        (5, "same"),
        (3, "same"),
        (None, "same"),
        (4, None),
        (6, ""),
        (7, warc_like),
        (7, warc_like),
        (8, large_html),
    ]
    pages_df = create_small_dataframe(
        spark,
        [
            (n, n and "http://a.example/\r\nb", html, "extra", "extra")
            for n, html in pages
        ],
        PAGES_SCHEMA,
    )
    archive_dir = tmp_path / "my archives"
    write_archives(
        pages_df.repartition(2),
        str(archive_dir),
        gzip=zipped,
        min_revisit_bytes=min_bytes,
        file_bytes=900,
    )

    files = sorted(archive_dir.glob("*.warc.gz" if zipped else "*.warc"))
    uncompressed = [
        gzip.decompress(file.read_bytes()) if zipped else file.read_bytes()
        for file in files
    ]
    assert (
        sum(len(salvage_entries(content, 1 << 30)) for content in uncompressed)
        == len(pages)
        and len(files) > 2
    )
    archives = read_archives(spark, str(archive_dir), stream_above=2000).stored()
    assert archives.gaps.isEmpty()
    responses = archives.records.where("record_type = 'response'").collect()
    assert all(
        row.payload == (dict(pages)[int(row.page_id)] or "").encode()
        for row in responses
    )
    columns = (
        "int(page_id)",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "int(refers_to)",
    )
    actual_df = archives.captures().selectExpr(*columns)
    assert Counter(map(tuple, actual_df.collect())) == expected_captures(
        pages, min_bytes
    )


@pytest.mark.parametrize("stream_above", [0, 1 << 20])
def test_revisit_of_corrupt_response_is_kept_and_gap_is_reported(
    spark, tmp_path, stream_above
):
    pages_df = create_small_dataframe(
        spark,
        [(n, None, generate_text(n // 3, 200), None, None) for n in (1, 2, 3)],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path / "sound"))
    content = bytearray(next(tmp_path.glob("sound/*.warc.gz")).read_bytes())
    content[100] ^= 0xFF
    (tmp_path / "damaged.warc.gz").write_bytes(content)
    archives = read_archives(
        spark, str(tmp_path / "damaged.warc.gz"), stream_above=stream_above
    ).stored()
    (gap,) = archives.gaps.collect()
    assert (gap.offset, gap.length) == (
        0,
        min(row.offset for row in archives.records.collect()),
    )
    captures = sorted(
        archives.captures().select("page_id", "record_type", "payload_bytes").collect()
    )
    assert captures == [
        ("2", "revisit", None),
        ("3", "response", len(generate_text(1, 200).encode())),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    create_small_dataframe(spark, [], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


def test_archived_pages_query_returns_every_page(spark, larger_sample):
    pages = [(row["page_id"], row["html"]) for row in read_rows(larger_sample, "pages")]
    actual = queries.archived_pages(spark, larger_sample).collect()
    assert Counter(row[:5] for row in actual) == expected_captures(pages)
