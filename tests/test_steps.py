"""Tests for the five cohort steps: hand-computed cases and equivalence of step-by-step and single-plan execution."""

from __future__ import annotations

from dataclasses import fields, replace

import pytest
from pyspark.sql.functions import concat, date_format, expr, lit, rand

from firstdose import (
    REGISTRY_A,
    REGISTRY_B,
    Cohort,
    FollowupWindow,
    Labels,
    Layout,
    Protocol,
    SchemaError,
    Step,
    Tables,
    add_first_stop,
    add_first_switch,
    add_followup_visits,
    add_prior_therapy,
    baseline_visits,
    codebook_of,
    study,
    with_labels,
)
from firstdose.plans import sql
from firstdose.sources.workspace import materialize, create_small_dataframe
from tests.made_up import make_dataframe
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    parse_date,
    to_sorted_tuples,
)

START_DATE = "2020-03-10"


def make_exposure(drug, start=None, stop=None, **overrides) -> dict:
    defaults = {"id": 1, "init_generic": 1, "drug_category": 250}
    return (
        defaults
        | {
            "generic_key": drug,
            "generic_start_date": parse_date(start),
            "generic_stop_date": parse_date(stop),
        }
        | overrides
    )


def make_initiator_visits(spark, rows):
    """Build a visits DataFrame from (id, visit date, stop date) tuples for patients initiating X on ``START_DATE``."""
    numbered_rows = (
        (row_no, patient_id, visit_date, parse_date(START_DATE), "X", stop_date)
        for row_no, (patient_id, visit_date, stop_date) in enumerate(rows)
    )
    return create_small_dataframe(
        spark,
        numbered_rows,
        "row_no int, id bigint, visitdate date, init_date date, druggrp string, first_stop_date date",
    )


def test_baseline_visit_selection_rules(spark):
    cases = {
        "the day itself": (["2020-03-09", "2020-03-10", "2020-06-01"], "2020-03-10"),
        "the later of two equally near": (
            ["2020-03-05", "2020-03-15", "2020-04-20"],
            "2020-03-15",
        ),
        "the nearer although earlier": (["2020-03-06", "2020-03-15"], "2020-03-06"),
        "the same month although farther": (["2020-02-29", "2020-03-28"], "2020-03-28"),
        "exactly at the cutoff": (["2019-09-09"], "2019-09-09"),
        "a day beyond the cutoff": (["2019-09-08"], None),
        "the next month": (["2020-04-01"], None),
        "the same month of another year": (["2019-03-10", "2021-03-10"], None),
    }
    patient_cases = list(enumerate(cases.values()))
    visits = make_dataframe(
        spark,
        "visits_a",
        [
            {"id": patient_id, "visitdate": parse_date(visit_date)}
            for patient_id, (dates, _) in patient_cases
            for visit_date in dates * 2
        ],
    )
    exposures = make_dataframe(
        spark,
        "exposures_a",
        [
            make_exposure("X", START_DATE, id=patient_id)
            for patient_id, _ in patient_cases
        ],
    )
    expected = [
        (patient_id, parse_date(visit_date), parse_date(baseline))
        for patient_id, (dates, baseline) in patient_cases
        for visit_date in dates
        if baseline and visit_date >= baseline
    ]
    assert (
        to_sorted_tuples(
            baseline_visits(visits, exposures, "X").select(
                "id", "visitdate", "base_visit"
            )
        )
        == expected
    )


def test_initiation_is_earliest_flagged_start_with_exact_drug_name(spark):
    records = [
        make_exposure("X", "2020-05-01"),
        make_exposure("X", "2020-02-01"),
        make_exposure("X ", "2019-11-01"),
        make_exposure("X", None),
    ]
    exposures = make_dataframe(
        spark,
        "exposures_a",
        [*records, make_exposure("X", "2019-12-01", init_generic=0)],
    )
    visits = make_dataframe(
        spark,
        "visits_a",
        [
            {"id": 1, "visitdate": parse_date("2020-01-01")},
            {"id": 1, "visitdate": parse_date("2020-05-01")},
        ],
    )
    baseline_visits(visits, exposures, "X", publish=True)
    assert to_sorted_tuples(
        spark.sql("SELECT DISTINCT init_date FROM X_base_visit")
    ) == [(parse_date("2020-02-01"),)]
    assert baseline_visits(visits, exposures, "X", cutoff_days=30).isEmpty()


def test_prior_therapy_merges_records_of_latest_prior_course(spark):
    exposures = make_dataframe(
        spark,
        "exposures_a",
        [
            make_exposure("A", "2019-01-01", reason_1=1),
            make_exposure(None, "2019-06-01", reason_1=4),
            make_exposure("B", "2019-06-01", reason_1=5, reason_2=6),
            make_exposure("B", "2019-06-01", reason_2=7),
            make_exposure("C", "2019-06-01", reason_1=9),
            make_exposure("D", START_DATE, reason_1=2),
            make_exposure("E", "2020-01-01", drug_category=100, reason_1=3),
        ],
    )
    visits = make_initiator_visits(
        spark,
        [
            (1, parse_date(START_DATE), None),
            (2, parse_date(START_DATE), None),
            (None, None, None),
        ],
    )
    columns = ("id", "base_prev_generic", "base_prev_reason_1", "base_prev_reason_2")
    unmatched_rows = [(2, None, None, None), (None, None, None, None)]
    assert to_sorted_tuples(add_prior_therapy(visits, exposures).select(*columns)) == [
        (1, "B", 5, 7),
        *unmatched_rows,
    ]
    assert to_sorted_tuples(
        add_prior_therapy(visits, exposures, categories=[100]).select(*columns)
    ) == [(1, "E", 3, None), *unmatched_rows]


VISIT_DAYS = [START_DATE, "2020-06-10", "2020-06-10", "2020-09-10", None]


@pytest.mark.parametrize(
    ("drugs", "has_stop", "cumstop", "reason"),
    [
        ("X", [0, 1, 1, 0, 0], [0, 1, 1, 1, 1], 10),
        (["X", "late"], [0, 1, 1, 0, 0], [0, 1, 1, 1, 1], 10),
        ("late", [0] * 5, [0] * 5, None),
        ([], [0] * 5, [0] * 5, None),
        (None, [1, 0, 0, 0, 0], [1] * 5, 3),
    ],
)
def test_first_stop_is_flagged_from_next_visit_onward(
    spark, drugs, has_stop, cumstop, reason
):
    stops = [
        ("X", "2020-08-01", 1),
        ("X", "2020-06-01", 10),
        ("X", "2020-06-01", 2),
        ("late", "2021-01-01", 4),
        (None, "2019-01-01", 3),
    ]
    exposures = make_dataframe(
        spark,
        "exposures_a",
        [make_exposure(drug, stop=stop, reason_1=code) for drug, stop, code in stops],
    )
    visits = make_initiator_visits(
        spark,
        [(1, parse_date(visit_date), None) for visit_date in VISIT_DAYS]
        + [(None, parse_date("2020-09-10"), None)],
    )
    result = add_first_stop(visits.drop("first_stop_date"), exposures, drugs)
    expected = [
        (row_no, stop_flag, cumulative_flag, reason if cumulative_flag else None)
        for row_no, (stop_flag, cumulative_flag) in enumerate(
            zip(has_stop, cumstop, strict=True)
        )
    ]
    assert to_sorted_tuples(
        result.select("row_no", "has_stop", "cumstop", "stop_reason_1")
    ) == [*expected, (5, 0, 0, None)]


@pytest.mark.parametrize(
    ("starts", "switch"),
    [
        ([(" x ", "06-01"), ("Z", "05-31"), ("b", "06-02"), ("Y", "06-01")], "Y"),
        ([("b", "06-01"), ("C", "06-01"), (" B", "06-01")], "b"),
        (
            [
                ("\tx", "06-01"),
                ("X", "06-02"),
                ("x", "06-03"),
                ("Y", "06-03"),
                ("A", "06-04"),
            ],
            "Y",
        ),
        ([(None, "06-01"), ("", "06-02")], ""),
        ([("X", "06-02")], None),
        ([("Y", "09-11")], None),
    ],
)
def test_first_switch_skips_restarts_and_requires_visit(spark, starts, switch):
    records = [
        make_exposure(drug, f"2020-{start}", id=patient_id)
        for drug, start in starts
        for patient_id in (1, 2)
    ]
    exposures = make_dataframe(
        spark,
        "exposures_a",
        [make_exposure("0", "2020-06-01", drug_category=100), *records],
    )
    stopped_patient_rows = [
        (
            1,
            parse_date(visit_date),
            None if visit_date == START_DATE else parse_date("2020-06-01"),
        )
        for visit_date in VISIT_DAYS
    ]
    result = add_first_switch(
        make_initiator_visits(
            spark, [*stopped_patient_rows, (2, parse_date("2020-09-10"), None)]
        ),
        exposures,
    )
    flags = (
        [(0, 0)] * 6
        if switch is None
        else [(0, 0), (1, 1), (1, 1), (0, 1), (0, 1), (0, 0)]
    )
    expected = [
        (row_no, switch_flag, cumulative_flag, switch if cumulative_flag else None)
        for row_no, (switch_flag, cumulative_flag) in enumerate(flags)
    ]
    assert (
        to_sorted_tuples(
            result.select("row_no", "first_switch", "cumswitch", "switchname")
        )
        == expected
    )


def test_followup_visit_selection_rules(spark):
    cases = {
        "equally near the target": ([180, 186, 186], None, 2),
        "on the stop": ([100, 150, 150, 200], 150, 1),
        "first after the stop": ([149, 160, 160, 200], 150, 1),
        "last before the stop": ([100, 200, 200, 300], 260, 2),
        "stopped before the window": ([95, 95, 183], 60, 0),
        "stopped before the initiation": ([95, 183], -5, 0),
        "stopped after the window": ([100, 190, 270], 350, 1),
        "the first day": ([90, 91], None, 1),
        "the last day": ([274, 275], None, 0),
        "outside": ([50], None, None),
    }
    rows, expected = [], []
    for patient_id, (visit_offsets, stop_offset, expected_index) in zip(
        [None, *range(1, len(cases))], cases.values(), strict=True
    ):
        if expected_index is not None:
            expected.append((len(rows) + expected_index, visit_offsets[expected_index]))
        rows += [
            (
                patient_id,
                parse_date(START_DATE, offset),
                (
                    None
                    if stop_offset is None or offset != visit_offsets[-1]
                    else parse_date(START_DATE, stop_offset)
                ),
            )
            for offset in visit_offsets
        ]
    result = add_followup_visits(make_initiator_visits(spark, [*rows, (1, None, None)]))
    assert result.count() == len(rows) + 1
    assert (
        to_sorted_tuples(result.where("fu_grp = 6").select("row_no", "fu_days"))
        == expected
    )


def test_visit_selected_by_two_windows_appears_twice(spark):
    visits = make_initiator_visits(
        spark,
        [(1, parse_date(START_DATE, 10), None), (1, parse_date(START_DATE, 250), None)],
    )
    assert to_sorted_tuples(
        add_followup_visits(visits, study.WIDE_WINDOWS).select("fu_days", "fu_grp")
    ) == [(10, None), (250, 6), (250, 12)]


def test_followup_window_excludes_visits_before_baseline(spark):
    visits = make_dataframe(
        spark,
        "visits_a",
        [
            {"id": 1, "visitdate": parse_date(START_DATE, offset)}
            for offset in (-12, 15)
        ],
    )
    protocol = Protocol(windows=[FollowupWindow(0, -30, 30, 0)])
    result = Cohort(
        visits,
        make_dataframe(spark, "exposures_a", [make_exposure("X", START_DATE)]),
        protocol=protocol,
    ).table()
    assert to_sorted_tuples(result.select("fu_days", "fu_grp")) == [(15, 0)]


def test_reason_columns_preserve_labels(spark):
    value_labels = {1: "harm"}
    exposures = with_labels(
        make_dataframe(spark, "exposures_a", []),
        {
            "reason_2_category": Labels("Kind", value_labels),
            "generic_key": Labels("Drug"),
        },
    )
    visits = make_initiator_visits(spark, []).drop("first_stop_date")
    assert codebook_of(add_prior_therapy(visits, exposures)) == {
        "base_prev_reason_2_category": Labels("Kind", value_labels)
    }
    assert codebook_of(add_first_stop(visits, exposures))[
        "stop_reason_2_category"
    ] == Labels(
        "First stop reason 2 category for initiator, from stop visit forward",
        value_labels,
    )


def test_missing_column_or_repeated_step_raises_schema_error(spark):
    visits = make_initiator_visits(spark, [])
    exposures = make_dataframe(spark, "exposures_a", [])
    with pytest.raises(SchemaError, match="'medicine' .role generic_key. is missing"):
        add_prior_therapy(visits, exposures, layout=Layout(generic_key="medicine"))
    with pytest.raises(SchemaError, match="already has first_stop_date"):
        add_first_stop(visits, exposures)


def test_index_columns_may_differ_in_case_only(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", True)
    visits = make_dataframe(
        session,
        "visits_a",
        [{"id": 1, "visitdate": parse_date(START_DATE), "indexn": 2, "index_total": 7}],
    )
    visits = visits.withColumnRenamed("index_total", "indexN")
    layout = Layout(index_total="indexN")
    result = baseline_visits(
        visits,
        make_dataframe(session, "exposures_a", [make_exposure("X", START_DATE)]),
        "X",
        layout=layout,
    )
    assert to_sorted_tuples(result.select("indexn", "index_total")) == [(2, 7)]


def test_string_ids_timestamps_and_string_dates_produce_same_table(spark, awkward):
    cohort = REGISTRY_A.cohort(Tables(spark, awkward))
    string_id = concat(lit("P"), "id")
    visit_timestamp = expr("CAST(visitdate AS timestamp_ntz) + INTERVAL 23 HOURS")
    string_dates = {
        name: date_format(name, "yyyy/M/d")
        for name in ("generic_start_date", "generic_stop_date")
    }
    visits = cohort.visits.withColumn("visitdate", visit_timestamp)
    exposures = cohort.exposures.withColumns(string_dates)
    converted_cohort = replace(
        cohort,
        visits=visits.withColumn("id", string_id),
        exposures=exposures.withColumn("id", string_id),
    )
    assert_tables_equal(
        converted_cohort.table(), cohort.table().withColumn("id", string_id)
    )


def test_steps_support_custom_column_names(spark, awkward):
    layout = Layout(
        **{role.name: f"my {role.name}.x" for role in fields(Layout) if role.default}
    )

    def rename_columns(df):
        return df.withColumnsRenamed(
            {role.name: layout.name(role.name) for role in fields(Layout)}
        )

    visits, exposures = (
        rename_columns(Tables(spark, awkward).read(name))
        for name in ("visits_a", "exposures_a")
    )
    result = rename_columns(
        materialize(baseline_visits(visits, exposures, study.STUDY_DRUG, layout=layout))
    )
    result = add_prior_therapy(result, exposures, layout=layout)
    result = materialize(
        rename_columns(
            add_first_stop(result, exposures, study.STUDY_DRUG, layout=layout)
        )
    )
    result = add_followup_visits(
        add_first_switch(result, exposures, layout=layout),
        study.WIDE_WINDOWS,
        layout=layout,
    )
    expected_sql = sql.table_a(study.STUDY_DRUG, sql.WIDE_WINDOWS)
    assert_matches_sql(
        result.drop(layout.row_no).toDF(*sql.TABLE_COLUMNS), expected_sql, awkward
    )


@pytest.mark.parametrize(
    "registry", [REGISTRY_A, REGISTRY_B], ids=lambda registry: registry.name
)
def test_separate_steps_on_multi_drug_table_match_single_plan(spark, awkward, registry):
    cohort = registry.cohort(Tables(spark, awkward))
    protocol = registry.protocol
    result = materialize(cohort.table(Step.PRIOR | Step.STOP, row_numbers=True))
    result = add_first_switch(
        result,
        cohort.exposures,
        categories=protocol.categories,
        per=["druggrp"],
        layout=registry.layout,
    )
    assert_tables_equal(
        add_followup_visits(result, protocol.windows, per=["druggrp"]).drop("row_no"),
        cohort.table(),
    )


def test_result_is_independent_of_input_row_order(spark, awkward):
    shuffled_inputs = (
        Tables(spark, awkward).read(name).repartition(5).sortWithinPartitions(rand(3))
        for name in ("visits_a", "exposures_a")
    )
    assert_matches_sql(
        Cohort(
            *map(materialize, shuffled_inputs), protocol=REGISTRY_A.protocol
        ).table(),
        sql.ALL_DRUGS_TABLE_A,
        awkward,
    )
