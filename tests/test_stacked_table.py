"""Tests for how a stacked table's rows are distributed across write tasks."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from firstdose.jobs.all_drugs import StackedTable


def test_replace_with_few_drugs_distributes_write_across_all_tasks(spark, tmp_path):
    df = spark.range(0, 8_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, 'rare', 'common') AS druggrp"
    )
    table = StackedTable(spark, str(tmp_path))
    for _ in range(2):
        table.replace(df, ["common", "rare"])
        files = Path(table.stored.folders()[-1]).rglob("*.parquet")
        assert max(pq.read_metadata(file).num_rows for file in files) == 900
        assert (table.read("common").count(), table.read("rare").count()) == (
            7_200,
            800,
        )
