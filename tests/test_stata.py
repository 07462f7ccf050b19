"""Test the Stata reader and writer against pandas' independent implementation. The corrupt files are synthetic."""

from __future__ import annotations

import struct
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from io import BytesIO
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pandas.io.stata import StataMissingValue, StataReader, StataStrLWriter
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from firstdose import (
    Labels,
    StataError,
    StoredTable,
    codebook_of,
    read_stata,
    with_labels,
    write_stata,
)
from firstdose.cli import main
from firstdose.jobs.exchange import export_table, import_table
from firstdose.sources.stata import (
    StataSource,
    long_texts,
    stata_files,
    tables,
    tag_column,
)
from firstdose.sources.stata.header import read_header
from firstdose.sources.workspace import create_small_dataframe
from tests.support import SimulatedJobFailure, interrupted_commit, to_sorted_tuples

CODEBOOK = {
    "reason": Labels(
        "Why it was stopped, “é”" + "…" * 57,
        {-1: "", 1: " lack of effect ", 7: "never used \U0001f9ee"},
    ),
    "drug": Labels("Drug"),
}
SCHEMA_DDL = (
    "n int, tiny tinyint, small smallint, id bigint, reason int, ratio float, score double, day date, "
    "seen timestamp_ntz, drug string, `näme` string"
)
LONG_STRING = "é" * 9000
ROWS = [
    (
        0,
        -128,
        32_767,
        2**53,
        2**31 - 1,
        0.1,
        -1e300,
        date(1900, 1, 1),
        datetime(1959, 1, 1, 0, 0, 1),
        " É\t",
        LONG_STRING,
    ),
    (
        1,
        100,
        -32_767,
        -(2**60),
        -(2**31),
        -1e38,
        5e-324,
        date(2200, 2, 28),
        datetime(2025, 1, 5),
        "x" * 2045,
        LONG_STRING,
    ),
    (2, *[None] * 10),
    (
        3,
        0,
        0,
        0,
        1,
        0.0,
        0.5,
        date(1960, 1, 1),
        datetime(1960, 1, 1),
        "",
        "GSO</strls>",
    ),
]


@pytest.fixture
def table(spark):
    return with_labels(create_small_dataframe(spark, ROWS, SCHEMA_DDL), CODEBOOK)


@pytest.fixture
def numbers(spark):
    return lambda count: spark.range(count, numPartitions=3).selectExpr("int(id) AS n")


def to_local_path(path: str) -> str:
    return path.removeprefix("file:")


def list_visible_files(folder: Path) -> list[str]:
    return sorted(
        path.name
        for path in folder.rglob("*")
        if path.is_file() and not path.name.startswith(".")
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_pandas_reads_same_values_and_labels_from_exported_files(
    table, tmp_path, single_file
):
    files = write_stata(
        table.repartitionByRange(3, "n"),
        str(tmp_path / "my export"),
        single_file=single_file,
    )
    assert len(files) == (1 if single_file else 3)
    actual = []
    for file in files:
        with StataReader(to_local_path(file), convert_categoricals=False) as reader:
            pdf = reader.read()
            actual += [
                tuple(None if pd.isna(value) else value for value in row)
                for row in pdf.itertuples(False)
            ]
            assert list(pdf.columns) == table.columns
            assert reader.value_labels() == {"reason": CODEBOOK["reason"].values}
            assert reader.variable_labels() == {
                name: Labels.of(table, name).variable or "" for name in table.columns
            }
    expected_df = table.fillna("").withColumn("day", col("day").cast("timestamp_ntz"))
    assert actual == to_sorted_tuples(expected_df)


def test_round_trip_preserves_types_and_labels(table, tmp_path):
    input_df = table.withColumns({"flag": col("n") > 1, "price": lit(Decimal("12.10"))})
    actual_df = export_table(input_df, str(tmp_path), order=["n"])
    assert (actual_df.dtypes, codebook_of(actual_df)) == (input_df.dtypes, CODEBOOK)
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(input_df.fillna(""))


def test_empty_table_writes_one_labelled_file(table, tmp_path):
    (file,) = write_stata(table.limit(0), str(tmp_path))
    with StataReader(to_local_path(file)) as reader:
        assert reader.value_labels() == {"reason": CODEBOOK["reason"].values}
    assert list(pd.read_stata(to_local_path(file)).columns) == table.columns


@pytest.mark.parametrize("byte_order", ["little", "big"])
def test_reads_pandas_file_consistently_across_split_sizes(
    spark, tmp_path, monkeypatch, byte_order
):
    if byte_order == "big":
        # pandas 2 writes long strings (strLs) in native byte order, regardless of the file's byte order.
        monkeypatch.setattr(
            StataStrLWriter, "_convert_key", lambda _, key: key[0] << 48 | key[1]
        )
        monkeypatch.setattr(
            "pandas.io.stata.StataStrLWriter", partial(StataStrLWriter, byteorder="big")
        )
    n = np.arange(3_000, dtype="int32")
    path = str(tmp_path / "production.dta")
    notes = ["" if k % 5 == 0 else f"note {k % 1200} é" * 150 for k in n]
    pdf = pd.DataFrame(
        {
            "n": n,
            "tiny": (n % 100).astype("int8"),
            "small": (-n).astype("int16"),
            "note": notes,
        }
    )
    pdf["ratio"] = np.where(n % 3, n / 4, np.nan).astype("float32")
    pdf["score"] = np.where(n % 7, n / 3, np.nan)
    pdf["day"] = pd.to_datetime(np.where(n % 2, n * 9.0 - 20_000, np.nan), unit="D")
    pdf["drug"] = [" é" * (k % 4) for k in n]
    pdf["kind"] = pd.Categorical.from_codes(n % 3 - 1, ["a", "b", "c"])
    options = {
        "convert_dates": {"day": "td"},
        "convert_strl": ["note"],
        "variable_labels": {"kind": "Kind é"},
    }
    pdf.to_stata(
        path,
        version=118,
        write_index=False,
        byteorder=byte_order,
        data_label="Made up",
        **options,
    )

    expected_pdf = pdf.assign(
        kind=pdf["kind"].cat.codes.astype("Int8").replace(-1, None),
        day=pdf["day"].dt.date,
    )
    for split_bytes, n_tasks in ((1 << 30, 1), (Path(path).stat().st_size // 7 + 1, 7)):
        actual_df = read_stata(spark, path, split_bytes=split_bytes)
        arrow_table = actual_df.withColumn("task", spark_partition_id()).toArrow()
        assert to_sorted_tuples(arrow_table.drop_columns("task")) == to_sorted_tuples(
            pa.Table.from_pandas(expected_pdf)
        )
        assert len(arrow_table["task"].unique()) == n_tasks
        assert codebook_of(actual_df) == {
            "kind": Labels("Kind é", {0: "a", 1: "b", 2: "c"})
        }
    with open(path, "rb") as file:
        assert len(long_texts.index_blocks(file, read_header(file, path))) > 1


def delivery(n_rows: int) -> pd.DataFrame:
    n = np.arange(n_rows, dtype="int32")
    columns = {"n": n, "tiny": (n % 100).astype("int8"), "small": (-n).astype("int16")}
    columns |= {
        "ratio": np.where(n % 3, n / 4, np.nan).astype("float32"),
        "score": np.where(n % 7, n / 3, np.nan),
    }
    columns |= {
        "day": pd.to_datetime(np.where(n % 2, n * 9.0, np.nan), unit="D"),
        "drug": [" é" * (k % 4) for k in n],
    }
    return pd.DataFrame(columns)


def write_delivery(pdf: pd.DataFrame, path: Path, release: int, **options) -> None:
    labels = {
        "variable_labels": {"drug": "Médicament"},
        "value_labels": {"tiny": {1: "léger"}, "n": {-5: "never"}},
    }
    pdf.to_stata(
        path,
        version=release,
        write_index=False,
        convert_dates={"day": "td"},
        **labels,
        **options,
    )


def test_reads_folder_with_mixed_releases_and_byte_orders(spark, tmp_path):
    pdf = delivery(200)
    for release in (114, 117, 118, 119):
        for byte_order in ("little", "big"):
            write_delivery(
                pdf,
                tmp_path / f"{release}{byte_order}.dta",
                release,
                byteorder=byte_order,
                data_label="x",
            )
    # pandas cannot write releases 115 (same layout as 114, here with a note added) or 113 (narrower format fields).
    content = (tmp_path / "114little.dta").read_bytes()
    n_columns = len(pdf.columns)
    formats_pos = 109 + n_columns * (1 + 33) + 2 * (n_columns + 1)
    format_offsets = range(formats_pos, formats_pos + 49 * n_columns, 49)
    notes_pos = formats_pos + n_columns * (49 + 33 + 81)
    note = struct.pack("<BI33s33s4s", 1, 70, b"_dta", b"note1", b"abc")
    (tmp_path / "115.dta").write_bytes(
        bytes([115]) + content[1:notes_pos] + note + content[notes_pos:]
    )
    formats_113 = b"".join(content[start : start + 12] for start in format_offsets)
    (tmp_path / "113.dta").write_bytes(
        bytes([113])
        + content[1:formats_pos]
        + formats_113
        + content[format_offsets.stop :]
    )

    actual_df = read_stata(
        spark, str(tmp_path), row_numbers=True, code_page="cp1252", split_bytes=6_000
    )
    expected_pdf = pd.concat([pdf.assign(day=pdf["day"].dt.date)] * 10).assign(
        row_no=range(1, 2_001)
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        pa.Table.from_pandas(expected_pdf, preserve_index=False)
    )
    codebook = {
        "n": Labels(values={-5: "never"}),
        "tiny": Labels(values={1: "léger"}),
        "drug": Labels("Médicament"),
    }
    assert codebook_of(actual_df) == codebook


@pytest.mark.parametrize("release", [117, 119])
def test_resolves_release_specific_strl_keys(spark, tmp_path, release):
    pdf = pd.DataFrame(
        {
            "n": range(300),
            "note": [f"note {k % 70} " * (k % 3 * 200) for k in range(300)],
        }
    )
    pdf["copy"] = pdf["note"].shift(1, fill_value="first")
    pdf.to_stata(
        tmp_path / "notes.dta",
        version=release,
        write_index=False,
        convert_strl=["note", "copy"],
    )
    actual_df = read_stata(
        spark, str(tmp_path), code_page="cp1252", split_bytes=100_000
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(pa.Table.from_pandas(pdf))


def test_decodes_legacy_files_with_given_code_page(spark, tmp_path):
    word = "отмена"
    legacy_text = word.encode("cp1251").decode("latin-1")
    for release, text in ((114, legacy_text), (117, legacy_text), (118, word)):
        labels = {"variable_labels": {"note": text}, "value_labels": {"n": {1: text}}}
        pdf = pd.DataFrame({"n": [1], "note": [text]})
        pdf.to_stata(
            tmp_path / f"{release}.dta", version=release, write_index=False, **labels
        )
    actual_df = read_stata(spark, str(tmp_path), code_page="cp1251")
    assert to_sorted_tuples(actual_df) == [(1, word)] * 3
    assert codebook_of(actual_df) == {
        "n": Labels(values={1: word}),
        "note": Labels(word),
    }


def test_compare_command_accepts_legacy_file(spark, tmp_path):
    pd.DataFrame({"id": [1, 2], "drug": ["é", "è"]}).to_parquet(
        tmp_path / "new.parquet"
    )
    production_pdf = pd.DataFrame({"subject_number": [1, 2], "drug": ["é", "ê"]})
    production_pdf.to_stata(tmp_path / "old.dta", version=114, write_index=False)
    args = [
        "--root",
        str(tmp_path),
        "--run-date",
        "2025-01-17",
        "--new",
        f"{tmp_path}/new.parquet",
        "--key",
        "id",
    ]
    main(
        [
            "compare",
            *args,
            "--production",
            f"{tmp_path}/old.dta",
            "--code-page",
            "cp1252",
        ]
    )
    report_df = StoredTable(spark, str(*tmp_path.rglob("comparison_2025-01-17"))).read()
    assert to_sorted_tuples(
        report_df.where("column_name = 'drug'").select("status", "n_different")
    ) == [("compared", 1)]


def test_truncated_legacy_file_fails_except_at_label_set_boundaries(tmp_path):
    write_delivery(delivery(5), tmp_path / "old.dta", 114)
    content = (tmp_path / "old.dta").read_bytes()
    label_set_counts = []
    for length in range(len(content) + 1):
        with suppress(StataError):
            variables = read_header(
                BytesIO(content[:length]), "old.dta", "cp1252"
            ).variables
            label_set_counts.append(
                sum(bool(variable.labels.values) for variable in variables)
            )
    assert label_set_counts == [0, 1, 2]


def test_column_pruning_skips_unselected_strls(spark, table, tmp_path):
    file = Path(to_local_path(*write_stata(table, str(tmp_path))))
    file.write_bytes(file.read_bytes().replace(b"<strls>GSO", b"<strls>???"))
    actual_df = read_stata(
        spark,
        str(tmp_path),
        columns=["drug", "reason"],
        row_numbers=True,
        split_bytes=20_000,
    )
    assert (actual_df.columns, codebook_of(actual_df)) == (
        ["reason", "drug", "row_no"],
        CODEBOOK,
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        table.selectExpr("reason", "coalesce(drug, '')", "n + 1")
    )
    with pytest.raises(Exception, match="long texts are damaged"):
        read_stata(spark, str(tmp_path), columns=["näme"]).collect()
    with pytest.raises(StataError, match="has no variable dose"):
        read_stata(spark, str(tmp_path), columns=["drug", "dose"])


def test_ignores_header_notes_and_bytes_after_null_terminator(spark, tmp_path):
    path = tmp_path / "noted.dta"
    pd.DataFrame({"drug": ["abcdef", "ab"]}).to_stata(
        path, version=118, write_index=False
    )
    note = (
        b"<ch>"
        + struct.pack("<I", 265)
        + b"_dta".ljust(129, b"\0")
        + b"note1".ljust(129, b"\0")
        + b"<data>\0</ch>"
    )
    content = bytearray(
        path.read_bytes().replace(b"</characteristics>", note + b"</characteristics>")
    )
    map_entries_pos = content.index(b"<map>") + len(b"<map>") + 9 * 8
    shifted_offsets = (
        offset + len(note)
        for offset in struct.unpack_from("<5Q", content, map_entries_pos)
    )
    struct.pack_into("<5Q", content, map_entries_pos, *shifted_offsets)
    path.write_bytes(content.replace(b"abcdefab\0\0\0\0", b"abcde\xffab\0def"))
    assert to_sorted_tuples(read_stata(spark, str(path))) == [("ab",), ("abcde�",)]


def test_tagged_missing_values_are_written_counted_and_imported_as_null(
    spark, tmp_path
):
    dtypes = {
        "subject_number": "int",
        "b": "tinyint",
        "c": "smallint",
        "d": "float",
        "e": "double",
    }
    df = create_small_dataframe(
        spark,
        [(9, None), (None, None), (None, "a"), (None, "z"), (-3, None)],
        "value int, tag string",
    )
    value_columns = (
        col("value").cast(dtype).alias(name) for name, dtype in dtypes.items()
    )
    tagged_df = df.select(
        *value_columns, *(col("tag").alias(tag_column(name)) for name in dtypes)
    )
    labels = {"b": Labels("Answer", {9: "other", 2_147_483_622: "refused"})}
    (file,) = write_stata(with_labels(tagged_df, labels), str(tmp_path / "export"))
    for _, column in pd.read_stata(
        to_local_path(file), convert_missing=True, convert_categoricals=False
    ).items():
        assert [
            v.string if isinstance(v, StataMissingValue) else v for v in column
        ] == [9, ".", ".a", ".z", -3]

    profile_df = import_table(spark, file, str(tmp_path / "imported"))
    assert {row[4:] for row in profile_df.collect()} == {(5, 3, 2, "-3", "9")}
    imported_df = StoredTable(spark, str(tmp_path / "imported")).read()
    assert (imported_df.columns, codebook_of(imported_df)) == (
        ["id", "b", "c", "d", "e"],
        labels,
    )
    assert to_sorted_tuples(imported_df) == [(-3,) * 5, (9,) * 5, *[(None,) * 5] * 3]


def test_truncated_files_and_unsupported_formats_raise_clear_errors(spark, tmp_path):
    path = tmp_path / "broken.dta"
    pd.DataFrame({"n": range(500)}).to_stata(path, version=117)
    with pytest.raises(
        StataError, match="not a Stata file of release 118 or 119; name its code page"
    ):
        read_stata(spark, str(path))
    pd.DataFrame({"n": range(500)}).to_stata(path, version=118)
    content = path.read_bytes()
    for unsupported in (
        content.replace(b"<release>118", b"<release>120"),
        bytes([110, 2, 1, 0]) + content,
        b"row_no,id",
        b"",
    ):
        path.write_bytes(unsupported)
        with pytest.raises(StataError, match="not a Stata file of release 113 to 119"):
            read_stata(spark, str(path))
    for truncated in (
        content[:60],
        content[:700],
        content[:-1000],
        content[:-1],
        content[:-1000] + content[-992:],
    ):
        path.write_bytes(truncated)
        with pytest.raises(StataError, match="truncated"):
            read_stata(spark, str(path))
    with pytest.raises(FileNotFoundError):
        read_stata(spark, str(tmp_path / "absent"))


def test_read_rejects_files_with_mismatched_schemas(spark, tmp_path):
    for name in "ab":
        pd.DataFrame({name: [1]}).to_stata(tmp_path / f"{name}.dta", version=118)
    with pytest.raises(Exception, match="other variables"):
        read_stata(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("column", "labels"),
    [
        ("9007199254740993 AS x", Labels()),
        ("9223372036854775807 AS x", Labels()),
        ("double('nan') AS x", Labels()),
        ("-1e308 AS x", Labels()),
        ("0.12345678901234567890 AS x", Labels()),
        ("TIMESTAMP_NTZ'2020-01-01 00:00:00.000001' AS x", Labels()),
        ("concat('a', chr(0)) AS x", Labels()),
        ("array(1) AS x", Labels()),
        ("1 AS `two words`", Labels()),
        ("1 AS using", Labels()),
        ("1 AS x", Labels("x" * 81)),
        ("1 AS x", Labels(values={1: "é" * 16_001})),
        ("1 AS x", Labels(values={2**31 - 1: "would read as a missing code"})),
        ("'a' AS x", Labels(values={1: "one"})),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_export_rejects_unsupported_values_names_and_labels(
    spark, tmp_path, column, labels
):
    with pytest.raises(Exception, match="cannot hold"):
        write_stata(
            with_labels(spark.sql(f"SELECT {column}"), {"x": labels}), str(tmp_path)
        )
    assert list_visible_files(tmp_path) == []


def test_rerun_replaces_export_only_when_verified_and_committed(
    spark, numbers, tmp_path, monkeypatch
):
    original_files = write_stata(numbers(4), str(tmp_path))
    with interrupted_commit(str(tmp_path)), pytest.raises(SimulatedJobFailure):
        write_stata(numbers(5), str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(
        StataError, match="read back differ"
    ):
        patched.setattr(
            tables, "_read", lambda *_: numbers(6).selectExpr("nullif(n, 2) AS n")
        )
        write_stata(numbers(6), str(tmp_path))
    assert stata_files(spark, str(tmp_path)) == original_files
    assert len(write_stata(numbers(30), str(tmp_path), file_bytes=20)) == 6
    numbered_df = read_stata(spark, str(tmp_path), row_numbers=True, split_bytes=700)
    assert to_sorted_tuples(numbered_df) == [(n, n + 1) for n in range(30)]


def test_failed_and_duplicate_task_attempts_leave_no_orphan_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("somebody else's file")
    writer = StataSource({"path": str(tmp_path), "file_bytes": "8"}).writer(
        StructType.fromDDL("n int"), False
    )

    def run_task_attempt(attempt_id: int, should_fail: bool = False):
        def generate_batches():
            yield pa.record_batch({"n": pa.array(range(5), pa.int32())})
            if should_fail:
                raise SimulatedJobFailure

        with patch.object(TaskContext, "get") as mock_get:
            (
                mock_get.return_value.partitionId.return_value,
                mock_get.return_value.taskAttemptId.return_value,
            ) = (0, attempt_id)
            return writer.write(generate_batches())

    with pytest.raises(SimulatedJobFailure):
        run_task_attempt(1, should_fail=True)
    assert list_visible_files(tmp_path) == ["notes.txt"]
    run_task_attempt(2)
    writer.commit([run_task_attempt(3)])
    assert to_sorted_tuples(read_stata(spark, str(tmp_path))) == [
        (n,) for n in range(5)
    ]
    writer.abort([None])
    assert list_visible_files(tmp_path) == ["notes.txt"]
