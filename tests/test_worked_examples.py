"""Tests comparing queries with hand-computed results on synthetic registries that cover boundary dates and ties.

Dates are written as day offsets from 15 January 2020, so that month spans offsets -14 to 16.
"""

from __future__ import annotations

from datetime import date, datetime, time

import pytest

from firstdose.jobs import queries as jobs
from firstdose.plans import queries as plans
from firstdose.quality import queries as quality
from firstdose.reports import queries as reports
from tests.made_up import write_tables
from tests.support import parse_date, to_sorted_tuples

Z, A = "zelvoratinib", "altrevomab"
CUT_DAY_OFFSET = 1813


def date_from_offset(offset: int | None) -> date | None:
    return None if offset is None else parse_date("2020-01-15", offset)


def make_visit(patient_id: int | None, offset: int | None, **overrides) -> dict:
    return {
        "id": patient_id,
        "visitdate": date_from_offset(offset),
        "indexn": 1,
    } | overrides


def visits(offsets_by_patient: dict[int, list[int]]) -> list[dict]:
    return [
        make_visit(patient_id, offset)
        for patient_id, offsets in offsets_by_patient.items()
        for offset in offsets
    ]


def make_exposure(
    patient_id: int,
    drug: str,
    start: int | None,
    stop: int | None = None,
    flag: int = 1,
    **overrides,
) -> dict:
    dates = {
        "generic_start_date": date_from_offset(start),
        "generic_stop_date": date_from_offset(stop),
    }
    return (
        {
            "id": patient_id,
            "generic_key": drug,
            "init_generic": flag,
            "drug_category": 250,
        }
        | dates
        | overrides
    )


def rows(df, *columns: str) -> list[tuple]:
    """Collect sorted rows, converting dates to day offsets and rounding floats to three decimal places."""

    def normalize_value(value):
        if isinstance(value, date):
            return (value - date_from_offset(0)).days
        return round(value, 3) if isinstance(value, float) else value

    return [
        tuple(map(normalize_value, row))
        for row in to_sorted_tuples(df.select(*columns) if columns else df)
    ]


@pytest.fixture(scope="module")
def anchors(tmp_path_factory) -> str:
    """Write a dataset of nine patients on one drug, each excluded or assigned a baseline by a different rule."""
    visit_offsets = {
        1: [-3, 0, 0],
        2: [-5, 5, 90],
        3: [-15, 16, 820],
        4: [-183, 17, 273],
        5: [-184, 17],
        6: [None],
    }
    same_day_visits = [
        make_visit(1, -3, indexn=2),
        make_visit(1, 0, indexn=2),
        make_visit(7, 91, indexn=None),
        make_visit(7, 91, indexn=3),
    ]
    tables = {
        "visits_a": visits(visit_offsets | {7: [-30, 274, 638, 819]}) + same_day_visits,
        "exposures_a": [
            *(make_exposure(patient_id, Z, 0) for patient_id in range(1, 8)),
            make_exposure(8, Z, 0, flag=0),
            make_exposure(9, Z, None),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("anchors"), tables)


@pytest.fixture(scope="module")
def followups(tmp_path_factory) -> str:
    """Write a dataset of seven initiators, one for each six-month visit selection case."""
    visit_offsets = {
        1: [90, 91],
        2: [180, 186],
        3: [120, 183],
        4: [119, 200, 210],
        5: [183, 200, 274],
        6: [100, 183],
    }
    stop_offsets = {1: 100, 2: None, 3: 120, 4: 120, 5: 273, 6: 50, 7: 274}
    tables = {
        "visits_a": visits({patient_id: [0] for patient_id in stop_offsets})
        + visits(visit_offsets | {7: [150, 273, 300]}),
        "exposures_a": [
            *(
                make_exposure(patient_id, Z, 0, stop)
                for patient_id, stop in stop_offsets.items()
            ),
            make_exposure(6, Z, -90, -10, flag=0),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("followups"), tables)


@pytest.fixture(scope="module")
def histories(tmp_path_factory) -> str:
    """Write a dataset of three treatment histories.

    Patient 1 stops, switches and restarts. Patient 2 stops without switching. Patient 3 stops and switches after
    their last visit, so no visit captures either event.
    """
    events = [
        {
            "id": 1,
            "drugkey": "ondrevel",
            "init": 1,
            "drugdate": date_from_offset(0),
            "st": 0,
            "reason1": 10,
        },
        {
            "id": 1,
            "drugkey": "\tOndrevel\xa0",
            "drugdate": date_from_offset(20),
            "st": 1,
            "stp": 0,
            "reason1": 7,
        },
        {
            "id": 1,
            "drugkey": None,
            "drugdate": date_from_offset(30),
            "stp": 1,
            "reason1": 99,
        },
        {"id": None, "drugkey": "unlisted", "drugdate": date_from_offset(40)},
    ]
    tables = {
        "visits_a": [
            make_visit(1, 0, site_id=1, age=50, pt_global=60, esr=9),
            make_visit(1, 0, site_id=2, age=51, pt_global=70),
            make_visit(1, 110, age=51, pt_global=40),
            make_visit(1, 365, pt_global=20),
            make_visit(2, 0, age=60),
            *visits({2: [50], 3: [0]}),
        ],
        "exposures_a": [
            make_exposure(2, Z, 0, 50),
            make_exposure(3, A, 30),
            make_exposure(3, Z, 0, 30, reason_1=5),
            make_exposure(2, A, 0, flag=0),
            make_exposure(
                1, " Old", -400, flag=0, drug_category=390, reason_1_category=1
            ),
            make_exposure(1, "old ", -300, flag=0, reason_1_category=2),
            make_exposure(1, "conventional", -200, flag=0, drug_category=100),
            make_exposure(
                1, Z, 0, 100, reason_1=5, reason_2=5, reason_3=10, reason_1_category=2
            ),
            make_exposure(1, Z, 0, 100, reason_1=7),
            make_exposure(1, "Zelvoratinib", 100, flag=0),
            make_exposure(1, A, 110),
            make_exposure(1, Z, 400),
        ],
        "exposure_fixes": [
            {"fix_id": 1, "fix_kind": "put", "row_no": 1}
            | make_exposure(2, Z, 0, 50, reason_1=5),
            {"fix_id": 2, "fix_kind": "withdraw", "row_no": 2},
        ],
        "value_labels": [
            {
                "column_name": "reason_1",
                "edition": "current",
                "code": 5,
                "label": "five",
            },
            {
                "column_name": "reason_1",
                "edition": "legacy",
                "code": 10,
                "label": "ten",
            },
        ],
        "visits_b": [{"id": 1, "visitdate": "2020/01/15"}],
        "drug_events_b": events,
        "drug_classes": [{"drug_name": "ondrevel", "drug_category": 250}],
    }
    return write_tables(tmp_path_factory.mktemp("histories"), tables)


def test_baseline_anchor_audit(spark, anchors):
    assert rows(quality.baseline_anchor_audit(spark, anchors)) == [
        (1, Z, 0, 0, "exact", 0, 2),
        (2, Z, 0, 5, "same_month", 5, 2),
        (3, Z, 0, 16, "same_month", 16, 2),
        (4, Z, 0, -183, "earlier", -183, 1),
        (5, Z, 0, None, "out_of_range", None, 0),
        (6, Z, 0, None, "no_visits", None, 0),
        (7, Z, 0, -30, "earlier", -30, 1),
    ]


def test_baseline_candidates(spark, anchors):
    assert rows(
        quality.baseline_candidates(spark, anchors),
        "id",
        "preference",
        "visitdate",
        "tier",
    ) == [
        *[(1, 1, 0, "exact"), (1, 2, -3, "same_month")],
        *[(2, 1, 5, "same_month"), (2, 2, -5, "same_month")],
        *[(3, 1, 16, "same_month"), (3, 2, -15, "earlier")],
        *[(4, 1, -183, "earlier"), (7, 1, -30, "earlier")],
    ]


def test_cohort_attrition(spark, anchors):
    assert rows(quality.cohort_attrition(spark, anchors)) == [(Z, 9, 8, 7, 6, 5, 2, 1)]


def test_baseline_cutoff_sensitivity(spark, anchors):
    assert rows(quality.baseline_cutoff_sensitivity(spark, anchors)) == [
        (Z, 0, 1, 2, 0, 4, None),
        (Z, 30, 1, 2, 1, 3, 30),
        (Z, 90, 1, 2, 1, 3, 30),
        (Z, 183, 1, 2, 2, 2, 106.5),
        (Z, 365, 1, 2, 3, 1, 132.333),
    ]


def test_repeated_compare_keys(spark, anchors):
    assert rows(quality.repeated_compare_keys(spark, anchors)) == [
        (1, Z, 0, 2, 1, 2, True),
        (7, Z, 91, 2, 3, 3, False),
    ]


def test_followup_rule_audit(spark, followups):
    assert rows(quality.followup_rule_audit(spark, followups)) == [
        (1, Z, 6, 91, 1, -92, "single"),
        (2, Z, 6, 186, 2, 3, "nearest"),
        (3, Z, 6, 120, 2, -63, "on_stop"),
        (4, Z, 6, 200, 3, 17, "after_stop"),
        (5, Z, 6, 200, 2, 17, "before_stop"),
        (5, Z, 12, 274, 1, -91, "single"),
        (6, Z, 6, 100, 2, -83, "earliest"),
        (7, Z, 6, 150, 2, -33, "nearest"),
        (7, Z, 12, 300, 1, -65, "single"),
    ]


def test_window_bounds_impact(spark, followups):
    expected = [(5, Z, 6, 274, 200), (5, Z, 12, None, 274), (7, Z, 6, 273, 150)]
    assert rows(quality.window_bounds_impact(spark, followups)) == expected


def test_stop_timing_audit(spark, followups):
    assert rows(quality.stop_timing_audit(spark, followups)) == [
        (1, Z, 0, 100, 100, None, None, "hidden"),
        (3, Z, 0, 120, 120, 120, 0, "shown"),
        (4, Z, 0, 120, 120, 200, 80, "shown"),
        (5, Z, 0, 273, 273, 274, 1, "shown"),
        (6, Z, 0, -10, 50, 0, 10, "before_initiation"),
        (7, Z, 0, 274, 274, 300, 26, "shown"),
    ]


def test_stop_rates(spark, followups):
    totals = (6, 4, 2.913, 137.312)
    assert rows(reports.stop_rates(spark, followups)) == [
        (Z, 2020, *totals),
        (Z, None, *totals),
        (None, None, *totals),
    ]


def test_followup_due_list(spark, tmp_path):
    start_offsets = {
        1: CUT_DAY_OFFSET - 91,
        2: CUT_DAY_OFFSET - 90,
        3: CUT_DAY_OFFSET - 273,
        4: CUT_DAY_OFFSET - 273,
    }
    tables = {
        "visits_a": [
            *(
                make_visit(patient_id, start, site_id=5)
                for patient_id, start in start_offsets.items()
            ),
            make_visit(3, CUT_DAY_OFFSET - 273),
            make_visit(4, CUT_DAY_OFFSET),
        ],
        "exposures_a": [
            make_exposure(patient_id, Z, start)
            for patient_id, start in start_offsets.items()
        ],
    }
    assert rows(quality.followup_due_list(spark, write_tables(tmp_path, tables))) == [
        (1, Z, 6, CUT_DAY_OFFSET + 92, CUT_DAY_OFFSET + 182, CUT_DAY_OFFSET - 91, 5),
        (3, Z, 6, CUT_DAY_OFFSET - 90, CUT_DAY_OFFSET, CUT_DAY_OFFSET - 273, None),
    ]


def test_site_data_quality(spark, tmp_path):
    entries = [(1, 1, 60), (2, 1, 61), (None, 1, 0), (1, None, 400)]
    visit_rows = [
        make_visit(
            patient_id,
            0,
            site_id=site_id,
            entered_at=datetime.combine(date_from_offset(lag_days), time(23)),
        )
        for patient_id, site_id, lag_days in entries
    ]
    assert rows(
        quality.site_data_quality(
            spark, write_tables(tmp_path, {"visits_a": visit_rows})
        )
    ) == [
        (1, 2020, 3, 2, 1, 0, 1, 60.5),
        (None, 2021, 1, 1, 0, 1, 0, None),
    ]


def test_baseline_covariates(spark, histories):
    columns = (
        "id",
        "druggrp",
        "base_visit",
        "site_id",
        "age",
        "pt_global",
        "esr",
        "n_prior_drugs",
    )
    assert rows(plans.baseline_covariates(spark, histories), *columns) == [
        (1, A, 110, None, 51, 40, None, 2),
        (1, Z, 0, 2, 51, 70, None, 1),
        (2, Z, 0, None, 60, None, None, 0),
        (3, A, 0, None, None, None, None, 1),
        (3, Z, 0, None, None, None, None, 0),
    ]


def test_baseline_measures(spark, histories):
    result = plans.baseline_measures(spark, histories).where("id = 1")
    expected = [
        (0, None, 70, None, 70),
        (110, 6, 40, None, 70),
        (365, 12, 20, None, 70),
    ]
    assert (
        rows(result, "visitdate", "fu_grp", "pt_global", "base_esr", "base_pt_global")
        == expected
    )


def test_initiation_events(spark, histories):
    assert rows(plans.initiation_events(spark, histories)) == [
        (1, A, 110, None, None, None, None),
        (1, Z, 0, 100, 5, A, 110),
        (2, Z, 0, 50, None, None, None),
        (3, A, 30, None, None, None, None),
        (3, Z, 0, 30, 5, A, 30),
    ]


def test_decoded_initiators(spark, histories):
    result = plans.decoded_initiators(spark, histories).where("id = 1")
    expected = [
        (0, None, None, "2"),
        (110, "five", "10", "2"),
        (365, "five", "10", "2"),
    ]
    assert (
        rows(
            result,
            "visitdate",
            "stop_reason_1",
            "stop_reason_3",
            "base_prev_reason_1_category",
        )
        == expected
    )


def test_repeat_initiations(spark, histories):
    assert rows(reports.repeat_initiations(spark, histories)) == [
        (1, A, 1, 110, 110, None, None),
        (1, Z, 1, 0, 0, 100, None),
        (1, Z, 2, 400, 365, None, 300),
        (2, Z, 1, 0, 0, 50, None),
        (3, A, 1, 30, 0, None, None),
        (3, Z, 1, 0, 0, 30, None),
    ]


def test_line_of_therapy(spark, histories):
    assert rows(reports.line_of_therapy(spark, histories)) == [
        *[
            (1, 1, "old", -400, None, None),
            (1, 2, Z, 0, "old", 400),
            (1, 3, A, 110, Z, 110),
        ],
        *[(2, 1, A, 0, None, None), (2, 2, Z, 0, A, 0)],
        *[(3, 1, Z, 0, None, None), (3, 2, A, 30, Z, 30)],
    ]


def test_top_treatment_sequences(spark, histories):
    expected = [
        (1, f"{A} > {Z}", 1, 0.333),
        (2, f"old > {Z} > {A}", 1, 0.333),
        (3, f"{Z} > {A}", 1, 0.333),
    ]
    assert rows(reports.top_treatment_sequences(spark, histories)) == expected


def test_registry_b_exposure_prep(spark, histories):
    columns = (
        "row_no",
        "drug_category",
        "reason1_3cat",
        "reason1_3cat_f",
        "drug_start_date",
        "drug_stop_date",
    )
    assert rows(plans.registry_b_exposure_prep(spark, histories), *columns) == [
        (1, 250, 1, "effectiveness", 0, None),
        (2, 250, 2, "safety", 20, 20),
        (3, 999, 9, "other", None, 30),
        (4, 999, None, None, None, None),
    ]


def test_reason_crosstab(spark, histories):
    actual = rows(quality.reason_crosstab(spark, histories))
    assert [row[:2] for row in actual] == [
        (code, category) for code in (7, 10, 99, None) for category in (1, 2, 9, None)
    ]
    assert [row for row in actual if row[2]] == [
        (7, 2, 1),
        (10, 1, 1),
        (99, 9, 1),
        (None, None, 1),
    ]


def test_pooled_registry_summary(spark, histories):
    assert rows(jobs.pooled_registry_summary(spark, histories)) == [
        *[("A", 2020, 3, 5, 3, 2, 1, 1), ("A", None, 3, 5, 3, 2, 1, 1)],
        *[("B", 2020, 1, 1, 0, 0, 0, 0), ("B", None, 1, 1, 0, 0, 0, 0)],
        (None, None, 4, 6, 3, 2, 1, 1),
    ]


def test_exposure_fix_impact(spark, histories):
    expected = [
        (2, Z, 50, 1, None, "update", "stop_reason_1"),
        (3, A, 0, 1, None, "delete", None),
    ]
    assert rows(jobs.exposure_fix_impact(spark, histories)) == expected


def test_followup_intervals(spark, histories):
    columns = (
        "id",
        "druggrp",
        "from_day",
        "to_day",
        "from_state",
        "to_state",
        "pt_global",
        "esr",
    )
    assert rows(plans.followup_intervals(spark, histories), *columns) == [
        (1, A, 0, 255, "on_drug", "on_drug", 40, 9),
        (1, Z, 0, 100, "on_drug", "stopped", 70, 9),
        (1, Z, 100, 110, "stopped", "switched", 70, 9),
        (1, Z, 110, 365, "switched", "switched", 40, 9),
        (2, Z, 0, 50, "on_drug", "stopped", None, None),
    ]
