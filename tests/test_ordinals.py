"""Test that row numbers follow storage order for any file layout or split size, and are used to break ties."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import csv, orc

from firstdose import (
    MONTHLY_WINDOWS,
    REGISTRY_A,
    REGISTRY_B,
    SchemaError,
    Tables,
    add_first_stop,
    add_first_switch,
    add_followup_visits,
    add_prior_therapy,
    baseline_visits,
    study,
    with_row_numbers,
)
from firstdose.plans.narrowing import restrict_to_initiators
from firstdose.plans.sql import STUDY_DRUG_TABLE, STUDY_DRUG_TABLE_B
from firstdose.sources import workspace
from firstdose.sources.schemas import SNAPSHOT_TABLES
from tests.made_up import make_dataframe
from tests.support import assert_matches_sql, parse_date, to_sorted_tuples

# Sorted by file name. The same names sort differently when URL-encoded.
FILE_NAMES = ("0", "10", "9", "A", "a b", "a!", "a+b", "z", "é")
WRITERS = {
    "parquet": lambda table, path: pq.write_table(table, path, row_group_size=97),
    "orc": lambda table, path: orc.write_table(
        table, path, stripe_size=1024, batch_size=97
    ),
    "csv": lambda table, path: csv.write_csv(
        table, path, csv.WriteOptions(include_header=False)
    ),
}


def write_uneven_files(
    table: pa.Table, folder: Path, file_format: str = "parquet"
) -> str:
    """Write the table to files of skewed sizes, preserving row order. The first file is empty."""
    folder.mkdir()
    bounds = [
        0,
        *(
            len(table) * n**2 // (len(FILE_NAMES) - 1) ** 2
            for n in range(len(FILE_NAMES))
        ),
    ]
    for name, (start, end) in zip(FILE_NAMES, pairwise(bounds), strict=True):
        WRITERS[file_format](table[start:end], str(folder / f"{name}.{file_format}"))
    return str(folder)


@pytest.fixture(scope="module")
def unnumbered(awkward, tmp_path_factory) -> str:
    """Write the edge-case tables sorted by ``row_no``, with that column dropped."""
    folder = tmp_path_factory.mktemp("unnumbered")
    for name in SNAPSHOT_TABLES:
        table = (
            pq.read_table(f"{awkward}/{name}.parquet")
            .sort_by("row_no")
            .drop_columns("row_no")
        )
        write_uneven_files(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("file_format", WRITERS)
@pytest.mark.parametrize(
    ("split_bytes", "broadcast_rows"), [(1 << 27, 100), (1 << 11, 0)]
)
def test_rows_are_numbered_by_file_and_position(
    spark, tmp_path, monkeypatch, file_format, split_bytes, broadcast_rows
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", broadcast_rows)
    session = spark.newSession()
    values = [n * 7919 % 1000 or None for n in range(4_000)]
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    folder = write_uneven_files(
        pa.table({"value": values, "twin": values}), tmp_path / "delivery", file_format
    )
    numbered = with_row_numbers(
        session.read.load(folder, file_format, "value bigint, twin bigint"), "place"
    )
    assert to_sorted_tuples(numbered.select("place", "value")) == list(
        enumerate(values, 1)
    )


def test_row_numbering_shuffles_only_file_metadata(spark, unnumbered, capsys):
    with_row_numbers(spark.read.parquet(f"{unnumbered}/visits_a.parquet")).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan.partition("BroadcastExchange")[0]
    assert "visitdate" not in plan.partition("BroadcastExchange")[2]


def test_individual_steps_assign_and_propagate_row_numbers(spark, unnumbered, awkward):
    visits, exposures = (
        spark.read.parquet(f"{unnumbered}/{name}.parquet")
        for name in ("visits_a", "exposures_a")
    )
    df = workspace.materialize(baseline_visits(visits, exposures, study.STUDY_DRUG))
    df = workspace.materialize(
        add_first_stop(add_prior_therapy(df, exposures), exposures, study.STUDY_DRUG)
    )
    df = add_followup_visits(add_first_switch(df, exposures), MONTHLY_WINDOWS)
    assert_matches_sql(df.drop("row_no"), STUDY_DRUG_TABLE, awkward)


@pytest.mark.parametrize(
    ("registry", "drug", "statement"),
    [
        (REGISTRY_A, study.STUDY_DRUG, STUDY_DRUG_TABLE),
        (REGISTRY_B, study.STUDY_DRUG_B, STUDY_DRUG_TABLE_B),
    ],
    ids="AB",
)
def test_jobs_accept_deliveries_without_row_numbers(
    spark, unnumbered, awkward, registry, drug, statement
):
    cohort = registry.cohort(Tables(spark, unnumbered, lookups=awkward), drug)
    assert_matches_sql(restrict_to_initiators(cohort).table(), statement, awkward)


def test_ties_across_files_are_broken_by_file_name(spark, tmp_path):
    visit = {
        "visitdate": parse_date("2020-07-01"),
        "init_date": parse_date("2020-01-01"),
    }
    for name in "cab":
        stops = {1: None, 2: parse_date("2020-02-01")}
        rows = [
            visit | {"id": patient, "first_stop_date": stop, "druggrp": name}
            for patient, stop in stops.items()
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    df = spark.read.parquet(str(tmp_path))
    selected_visits = (
        add_followup_visits(df).where("fu_grp = 6").select("id", "druggrp", "row_no")
    )
    assert to_sorted_tuples(selected_visits) == [(1, "c", 5), (2, "a", 2)]
    exposure = {
        "id": 2,
        "drug_category": 250,
        "generic_start_date": parse_date("2020-03-01"),
    }
    exposures = make_dataframe(
        spark, "exposures_a", [exposure | {"generic_key": name} for name in "ab"]
    )
    assert to_sorted_tuples(
        add_first_switch(df, exposures).select("id", "switchname").distinct()
    ) == [(1, None), (2, "b")]
    assert "row_no" in add_prior_therapy(df, exposures).columns
    assert "row_no" in add_first_stop(df.drop("first_stop_date"), exposures).columns
    with pytest.raises(SchemaError, match="row_no"):
        add_followup_visits(df.groupBy(*df.columns).count())
