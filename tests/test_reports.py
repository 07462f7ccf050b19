"""Test treatment history, drug usage and survival reports against hand-calculated results."""

from __future__ import annotations

import pytest

from firstdose.reports import histories, survival, usage
from firstdose.sources.workspace import create_small_dataframe
from firstdose.streaming.monitors import sessionize_visits
from tests.made_up import make_dataframe
from tests.support import parse_date, to_sorted_tuples


def date_from_offset(offset: int | None):
    """Return the date ``offset`` days after 2020-01-01, or None if ``offset`` is None."""
    return None if offset is None else parse_date("2020-01-01", offset)


def make_courses(spark, *rows):
    """Build one patient's exposures DataFrame from (drug, start day, stop day, category) tuples."""
    columns = (
        "generic_key",
        "generic_start_date",
        "generic_stop_date",
        "drug_category",
    )
    values = (
        (drug, date_from_offset(start), date_from_offset(stop), category)
        for drug, start, stop, category in rows
    )
    return make_dataframe(
        spark,
        "exposures_a",
        [{"id": 1, **dict(zip(columns, row, strict=True))} for row in values],
    )


def test_switch_chain_skips_restarts_and_overlaps_and_ends_at_ongoing_course(spark):
    rows = [
        ("a", 0, 10),
        ("b", 5, 50),
        ("A ", 10, 12),
        ("c", 10, 10),
        ("d", 10, 99),
        ("a", 11, None),
        ("b", 90, 95),
    ]
    result = histories.build_switch_chains(
        make_courses(spark, *((*row, 250) for row in rows)), [250]
    )
    assert to_sorted_tuples(result) == [
        (1, 1, "a", date_from_offset(0), date_from_offset(10)),
        (1, 2, "c", date_from_offset(10), date_from_offset(10)),
        (1, 3, "a", date_from_offset(11), None),
    ]


def test_switch_chain_has_no_length_limit(spark):
    daily_switches = make_courses(
        spark, *(("ab"[offset % 2], offset, offset + 1, 250) for offset in range(2_000))
    )
    assert to_sorted_tuples(histories.build_switch_chains(daily_switches, [250]))[
        -1
    ] == (1, 2_000, "b", date_from_offset(1_999), date_from_offset(2_000))


def test_episodes_merge_courses_within_sixty_days_of_latest_stop(spark):
    rows = [(0, 100), (10, 20), (160, 170), (231, None), (900, 910)]
    result = histories.build_treatment_episodes(
        make_courses(spark, *(("a", *row, 100) for row in rows))
    )
    assert to_sorted_tuples(result) == [
        (1, "a", 1, date_from_offset(0), date_from_offset(170), 3),
        (1, "a", 2, date_from_offset(231), None, 2),
    ]


def test_start_and_stop_events_are_paired_in_date_order(spark):
    markers = {
        "start": {"st": 0},
        "stop": {"stp": 1},
        "both": {"st": 1, "stp": 0},
        "neither": {},
    }
    events = [
        "stop",
        "both",
        "start",
        "neither",
        "both",
        "start",
        "stop",
        "stop",
        "start",
    ]
    rows = [
        {
            "id": 1,
            "drugkey": "a",
            "drugdate": date_from_offset(n),
            "reason1": n,
            **markers[event],
        }
        for n, event in enumerate(events)
    ]
    result = histories.build_episodes_from_events(
        make_dataframe(spark, "drug_events_b", rows)
    )
    assert to_sorted_tuples(result) == [
        (1, "a", date_from_offset(1), date_from_offset(1), 1),
        (1, "a", date_from_offset(2), date_from_offset(6), 6),
        (1, "a", date_from_offset(8), None, None),
    ]


def test_drug_is_active_on_start_date_but_not_on_stop_date(spark):
    exposures = make_courses(
        spark,
        ("b", 10, 20, 250),
        ("B", 15, 30, 100),
        ("a", 20, None, 999),
        ("c", 10, 10, 250),
    )
    visits = make_dataframe(
        spark,
        "visits_a",
        [
            {"id": 1, "visitdate": date_from_offset(offset)}
            for offset in (9, 10, 10, 15, 20, 30)
        ],
    )
    assert [
        row[2:]
        for row in to_sorted_tuples(usage.get_active_drugs(visits, exposures, [250]))
    ] == [
        (0, None, False, False),
        (1, "b", False, True),
        (1, "b", True, True),
        (2, "a|b", True, False),
        (1, "a", False, False),
    ]


def test_monthly_usage_deduplicates_patients_with_overlapping_courses(spark):
    exposures = make_courses(
        spark,
        ("a", -400, 35, 250),
        ("a", 2, 4, 250),
        ("a", 3, 40, 250),
        ("a", 100, None, 250),
    )
    result = usage.compute_monthly_usage(
        exposures, parse_date("2020-01-01"), parse_date("2020-05-01")
    )
    assert [
        (month.month, *counts) for _, month, *counts in to_sorted_tuples(result)
    ] == [
        (1, 1, 1, 1),
        (2, 1, 0, 1),
        (4, 1, 1, 0),
        (5, 1, 0, 0),
    ]


@pytest.fixture
def times(spark):
    rows = [
        (2, True, "safety"),
        (2, False, "unknown"),
        (5, True, "other"),
        (7, False, "unknown"),
        (9, True, "safety"),
    ]
    return create_small_dataframe(
        spark,
        (("a", *row) for row in rows),
        "druggrp string, days int, stopped boolean, cause string",
    )


def test_kaplan_meier_with_greenwood_standard_error(times):
    assert [
        row[1:] for row in to_sorted_tuples(survival.estimate_survival_curve(times))
    ] == [
        pytest.approx((2, 5, 1, 4 / 5, 4 / 5 * (1 / 20) ** 0.5)),
        pytest.approx((5, 3, 1, 8 / 15, 8 / 15 * (1 / 20 + 1 / 6) ** 0.5)),
        (9, 1, 1, 0, None),
    ]


def test_cumulative_incidences_sum_to_overall_stop_probability(times):
    result = {
        row.cause: row.incidence
        for row in survival.estimate_cumulative_incidence(times, [5]).collect()
    }
    assert result == pytest.approx(
        {"safety": 1 / 5, "other": 4 / 15, "effectiveness": 0, "unknown": 0}
    )
    assert sum(result.values()) == pytest.approx(1 - 8 / 15)


def test_sessionization_splits_only_when_gap_exceeds_limit(spark):
    calendars = create_small_dataframe(
        spark,
        [(1, [date_from_offset(0), date_from_offset(365), date_from_offset(731)])],
        "id int, calendar array<date>",
    )
    assert to_sorted_tuples(sessionize_visits(calendars, 365)) == [
        (1, date_from_offset(0), date_from_offset(365), 2),
        (1, date_from_offset(731), date_from_offset(731), 1),
    ]
