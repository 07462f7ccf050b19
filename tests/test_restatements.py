"""Test report restatements over a long history of data cuts."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq

from firstdose import REGISTRY_A, Tables
from firstdose.jobs.history import CutStates
from firstdose.jobs.restatements import compute_restatements
from firstdose.sources import workspace
from tests import made_up
from tests.support import parse_date, to_sorted_tuples


def test_patient_with_monthly_visits_is_not_materialized_per_cut(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "_shared_folder", lambda _: str(tmp_path / "shared"))
    cuts = [date(2023, month, 1) for month in range(1, 13)]
    course = {
        "generic_start_date": parse_date("2023-01-10"),
        "generic_stop_date": parse_date("2023-02-20"),
    }
    exposures = [{"id": 1, "generic_key": "X", "init_generic": 1} | course]
    visits = [
        {"id": 1, "visitdate": cut, "entered_at": datetime(2023, cut.month, 2)}
        for cut in cuts
    ]
    folder = made_up.write_tables(
        tmp_path, {"visits_a": visits, "exposures_a": exposures}
    )
    states = CutStates(spark, str(tmp_path / "states"))
    states.add(REGISTRY_A.cohort(Tables(spark, folder)), cuts)

    n_materialized_rows = sum(
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "shared").rglob("*.parquet")
    )
    assert n_materialized_rows <= len(visits) + len(exposures)
    reports = workspace.create_small_dataframe(
        spark, [(cuts[2], "X")], "cut_date date, druggrp string"
    )
    assert to_sorted_tuples(
        compute_restatements(states, reports, cuts[-1]).select(
            "n_reported", "n_stop_missed"
        )
    ) == [(1, 1)]
