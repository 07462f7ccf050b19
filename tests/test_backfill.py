"""Tests that a backfill recomputes only the patients whose rows changed."""

from __future__ import annotations

from datetime import date, datetime
from unittest.mock import patch

from firstdose import REGISTRY_A, Cohort, Tables
from firstdose.jobs.backfill import run_backfill
from tests import made_up
from tests.support import parse_date, to_sorted_tuples

INITIATION_RECORD = {
    "generic_key": "X",
    "init_generic": 1,
    "generic_start_date": parse_date("2020-06-10"),
}
EXPOSURES = [INITIATION_RECORD | {"id": patient_id} for patient_id in range(50)]
VISITS = [
    {"id": patient_id, "visitdate": parse_date("2020-06-01")}
    for patient_id in range(50)
]


def test_later_cuts_recompute_only_patients_with_new_rows(spark, tmp_path):
    late_arrival = {"entered_at": datetime(2024, 12, 1)}
    visits = [*VISITS, {"id": 1, "visitdate": parse_date("2021-01-01")} | late_arrival]
    exposures = [
        *EXPOSURES,
        INITIATION_RECORD
        | {"id": 2, "generic_start_date": parse_date("2010-01-01")}
        | late_arrival,
    ]
    source = Tables(
        spark,
        made_up.write_tables(tmp_path, {"visits_a": visits, "exposures_a": exposures}),
    )
    with patch.object(
        Cohort, "initiations", autospec=True, side_effect=Cohort.initiations
    ) as initiations_spy:
        summary_df = run_backfill(
            source,
            str(tmp_path / "cuts"),
            REGISTRY_A,
            None,
            date(2024, 12, 1),
            date(2025, 1, 1),
        )
    assert sorted(
        call.args[0].visits.count() for call in initiations_spy.call_args_list
    ) == [3, 50]
    assert to_sorted_tuples(summary_df.select("n_patients", "n_rows", "n_left")) == [
        (49, 50, 1),
        (50, 50, None),
    ]
