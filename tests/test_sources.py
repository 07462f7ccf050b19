"""Tests for schema validation, stored tables and the shared work folder."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from firstdose import Labels, SchemaError, StoredTable, Tables, codebook_of, with_labels
from firstdose.sources import store, workspace
from firstdose.sources.files import HadoopFolder
from firstdose.sources.workspace import (
    collect_bounded,
    new_work_folder,
    create_small_dataframe,
)
from tests.made_up import make_dataframe
from tests.support import to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"))


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "key int, value string"
    )


def test_read_reports_all_schema_mismatches(spark, tmp_path):
    invalid_df = (
        make_dataframe(spark, "visits_a", [])
        .drop("indexn")
        .withColumn("id", lit("7"))
        .withColumn("extra", lit(1))
    )
    invalid_df.write.parquet(str(tmp_path / "visits_a.parquet"))
    with pytest.raises(
        SchemaError, match="'id' is string, not bigint; column 'indexn' is missing$"
    ):
        Tables(spark, str(tmp_path)).read("visits_a")


def test_replace_preserves_snapshot_for_existing_readers(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, "old")))
    old_df = table.read()
    old_folders = table.folders()
    table.replace(rows((2, "new")))
    assert (to_sorted_tuples(old_df), to_sorted_tuples(table.read())) == (
        [(1, "old")],
        [(2, "new")],
    )
    assert table.unused_folders() == old_folders


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, "old")))
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('lost'), 'new') AS value"
    )
    for write in (table.replace, lambda df: table.upsert(df, ["key"])):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert (table.version(), to_sorted_tuples(table.read())) == (1, [(1, "old")])


def test_upsert_updates_inserts_and_deletes_by_key(table, rows):
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    for _ in range(2):
        table.upsert(
            rows((1, "f"), (4, "g"), (None, "h")),
            ["key"],
            remove=rows((1, ""), (2, "")),
        )
    assert to_sorted_tuples(table.read()) == [(1, "f"), (3, "d"), (4, "g"), (None, "h")]
    table.upsert(rows((2, "g")), ["value"])
    table.append(rows((1, "i")))
    expected = [(1, "f"), (1, "i"), (2, "g"), (3, "d"), (None, "h")]
    assert to_sorted_tuples(table.read()) == expected
    table.compact()
    assert to_sorted_tuples(table.spark.read.parquet(*table.folders())) == expected


def test_upsert_rejects_schema_mismatch(table, rows):
    table.replace(rows())
    with pytest.raises(SchemaError):
        table.upsert(rows().drop("value"), ["key"])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_empty_partitioned_table_preserves_columns_and_labels(table, rows, file_format):
    codebook = {"key": Labels("Key", {1: "one"})}
    table.replace(
        with_labels(rows(), codebook), partition_by=["value"], file_format=file_format
    )
    assert (table.read().columns, table.read().count(), codebook_of(table.read())) == (
        ["key", "value"],
        0,
        codebook,
    )


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.create_text("1.json", "first é")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first é"


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_work_folders_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "/shared/"})
    first = new_work_folder(session, "job")
    second = new_work_folder(session, "job")
    assert first != second
    assert Path(first).is_relative_to("/shared")


def test_work_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(make_stub_session("yarn", {}), "job")


def test_collect_bounded_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_COLLECTED_ROWS", 3)
    assert len(collect_bounded(spark.range(3), "labels")) == 3
    with pytest.raises(ValueError, match="labels has more than 3 rows"):
        collect_bounded(spark.range(4), "labels")


def test_repeated_upserts_compact_small_folders_without_rewriting_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 3)
    table = StoredTable(spark, str(tmp_path))
    table.replace(
        spark.range(20_000).withColumn("version", lit(0)), built_by={"rules": 1}
    )
    (base_folder,) = table.folders()
    for version in range(1, 7):
        updates_df = spark.range(version, version + 2, numPartitions=1).withColumn(
            "version", lit(version)
        )
        table.upsert(
            updates_df,
            ["id"],
            remove=spark.range(version - 1, version, numPartitions=1),
        )
        assert len(table.folders()) <= 3 and table.folders()[0] == base_folder
    assert to_sorted_tuples(table.read().where("id < 9")) == [(6, 6), (7, 6), (8, 0)]
    assert (table.read().count(), table.built_by()) == (19_994, {"rules": 1})
