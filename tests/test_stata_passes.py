"""Test that Stata imports and exports avoid redundant passes over the data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit

from firstdose import read_stata, write_stata
from firstdose.jobs.exchange import import_table
from firstdose.sources import stata, workspace
from firstdose.sources.stata import tag_column
from tests.support import to_sorted_tuples

ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def tagged_file(spark, tmp_path_factory) -> str:
    """Return the path of a Stata file with 400 answers split evenly between non-missing, '.', '.a' and '.z'."""
    df = spark.range(400).selectExpr(
        "id AS subject_number", "if(id % 4 = 0, int(id), NULL) AS answer", "'x' AS note"
    )
    tagged_df = df.withColumn(
        tag_column("answer"), expr("array(NULL, '', 'a', 'z')[subject_number % 4]")
    )
    return write_stata(
        tagged_df, str(tmp_path_factory.mktemp("tagged")), single_file=True
    )[0]


def test_import_writes_each_row_once(spark, tagged_file, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "_shared_folder", lambda _: str(tmp_path / "shared"))
    profile_df = import_table(spark, tagged_file, str(tmp_path / "imported"))
    counts = to_sorted_tuples(
        profile_df.select("column_name", "n_rows", "n_missing", "n_tagged", "max_value")
    )
    assert counts == [
        ("answer", 400, 300, 200, "396"),
        ("id", 400, 0, 0, "399"),
        ("note", 400, 0, 0, None),
    ]
    assert sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ) == 400 + len(counts)


@pytest.mark.parametrize("split_bytes", [None, 700])
def test_count_tags_matches_read_stata_across_split_sizes(
    spark, tagged_file, split_bytes
):
    counts_df = stata.count_tags(spark, tagged_file, split_bytes=split_bytes)
    assert to_sorted_tuples(counts_df) == [("answer", 200), ("subject_number", 0)]
    df = read_stata(spark, tagged_file, tags=True, split_bytes=split_bytes)
    assert to_sorted_tuples(df.groupBy(tag_column("answer")).count()) == [
        ("a", 100),
        ("z", 100),
        (None, 200),
    ]


@pytest.mark.parametrize(("width", "n_unmeasured"), [(5, 10), (5_000, 0)])
def test_export_evaluates_input_twice_and_checks_batch_size_only_for_strls(
    spark, tmp_path, width, n_unmeasured
):
    evaluated_rows, unmeasured_rows = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def count_rows(batches):
        for batch in batches:
            evaluated_rows.add(len(batch))
            unmeasured_rows.add(
                len(batch)
                if TaskContext.get().getLocalProperty(ARROW_MAX_BYTES_KEY)
                else 0
            )
            yield batch

    df = spark.range(10).select("id", lit("x" * width).alias("note"))
    write_stata(df.mapInArrow(count_rows, df.schema), str(tmp_path))
    assert (evaluated_rows.value, unmeasured_rows.value) == (20, n_unmeasured)
    assert spark.sparkContext.getLocalProperty(ARROW_MAX_BYTES_KEY) is None
    assert to_sorted_tuples(read_stata(spark, str(tmp_path))) == to_sorted_tuples(df)
