"""Tests that the cost of building cut history scales with the changes between cuts."""

from __future__ import annotations

from datetime import date, datetime
from unittest.mock import patch

from firstdose import REGISTRY_A, Cohort, Tables
from firstdose.jobs.history import CutStates, build_revisions
from firstdose.operators.joins import ROWS_PER_SALT_BUCKET
from firstdose.plans.partitioning import build_partitioned_by_patient
from firstdose.plans.sql import ALL_DRUGS_TABLE_A
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    parse_date,
    to_sorted_tuples,
)


def test_revisions_need_only_endpoints_of_unchanged_runs(spark, tmp_path):
    cuts = [date(2023, month, 1) for month in range(1, 13)]
    exposure_dates = {
        "generic_start_date": parse_date("2020-06-10"),
        "generic_stop_date": parse_date("2023-06-01"),
    }
    exposures = [{"id": 1, "generic_key": "X", "init_generic": 1} | exposure_dates]
    visits = [{"id": 1, "visitdate": parse_date("2020-06-01")}]
    visits += [
        {"id": 1, "visitdate": cut, "entered_at": datetime(2023, cut.month, 2)}
        for cut in cuts[:6]
    ]
    folder = made_up.write_tables(
        tmp_path, {"visits_a": visits, "exposures_a": exposures}
    )
    states = CutStates(spark, str(tmp_path / "states"))
    states.add(REGISTRY_A.cohort(Tables(spark, folder)), cuts)

    assert states.read(cuts).count() == 12
    assert to_sorted_tuples(states.run_ends(cuts).selectExpr("month(cut_date)")) == [
        (1,),
        (6,),
        (7,),
        (12,),
    ]
    for subset in (cuts, cuts[2:9], cuts[::2]):
        assert (
            assert_tables_equal(
                build_revisions(states.run_ends(subset), subset),
                build_revisions(states.read(subset), subset),
            )
            == 2
        )


def test_only_skewed_patient_uses_salted_plan(spark, tmp_path):
    initiation = {
        "generic_key": "X",
        "init_generic": 1,
        "generic_start_date": parse_date("2020-06-10"),
    }
    exposures = [initiation | {"id": patient_id} for patient_id in range(50)]
    visits = [
        {"id": patient_id, "visitdate": parse_date("2020-06-01")}
        for patient_id in range(50)
    ]
    skewed_visits = [
        {"id": 0, "visitdate": parse_date("2020-06-02", n % 900), "indexn": n}
        for n in range(ROWS_PER_SALT_BUCKET)
    ]
    folder = made_up.write_tables(
        tmp_path, {"visits_a": visits + skewed_visits, "exposures_a": exposures}
    )
    with patch.object(
        Cohort, "initiations", autospec=True, side_effect=Cohort.initiations
    ) as initiations_spy:
        assert_matches_sql(
            build_partitioned_by_patient(REGISTRY_A.cohort(Tables(spark, folder))),
            ALL_DRUGS_TABLE_A,
            folder,
        )
    cohorts = (call.args[0] for call in initiations_spy.call_args_list)
    assert {cohort.skewed: cohort.exposures.count() for cohort in cohorts} == {
        False: 49,
        True: 1,
    }
