"""Test unique key constraints, release validation and data cut history."""

from __future__ import annotations

from collections.abc import Container
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from firstdose import (
    REGISTRY_A,
    REGISTRY_B,
    CardinalityError,
    Protocol,
    StoredTable,
    Tables,
    UniqueKey,
    study,
)
from firstdose.cli import main
from firstdose.jobs.backfill import monthly_cuts, read_cuts
from firstdose.jobs.history import CutStates, run_history
from firstdose.jobs.monthly import drug_table, run_monthly
from firstdose.jobs.release import Release
from firstdose.jobs.restatements import compute_restatements
from firstdose.jobs.snapshots import Cut, snapshot_delivery
from firstdose.operators import guards
from firstdose.plans.sql import ALL_DRUGS_TABLE_B, STUDY_DRUG_TABLE
from firstdose.sources.workspace import materialize, create_small_dataframe
from tests import made_up
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_tables_equal,
    parse_date,
    interrupted_commit,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def faulty(tmp_path_factory) -> str:
    """Write the edge-case tables with duplicate keys for a patient outside all cohorts and for an unused drug."""
    rows = made_up.make_edge_case_rows(seed=1)
    duplicates = [{"id": 5000, "row_no": 1}] * 3 + [
        {"id": 5000, "row_no": 2, "indexn": n} for n in (1, 2)
    ]
    allowed_rows = [{"id": None, "row_no": 1}] * 2 + [
        {"id": 5001, "row_no": 1},
        {"id": 5001, "row_no": 2},
    ]
    extra_rows = {
        "visits_a": duplicates,
        "visits_b": duplicates + allowed_rows,
        "drug_events_b": allowed_rows,
    }
    extra_rows["drug_classes"] = [{"drug_name": "never used", "drug_category": 100}]
    return made_up.write_tables(
        tmp_path_factory.mktemp("faulty"),
        {n: rows[n] + extra_rows.get(n, []) for n in rows},
    )


def test_unique_key_violation_aborts_write_before_commit(spark, tmp_path):
    key = UniqueKey("visits", ["id", "row.no"])
    table = StoredTable(spark, str(tmp_path))
    valid_df = create_small_dataframe(
        spark,
        [(1, 1, "a"), (2, 1, "a"), (2, None, None)],
        "id int, `row.no` int, note string",
    )
    table.replace(key.enforced(valid_df))
    with pytest.raises(
        Exception,
        match="""visits breaks .* per id and row.no' at {"id":2,"row.no":null}""",
    ):
        table.replace(
            key.enforced(valid_df.union(valid_df.where("note IS NULL"))).select("note")
        )
    assert_tables_equal(table.read(), valid_df)


def test_staging_materializes_rows_without_shuffle(spark, capsys):
    df = create_small_dataframe(
        spark,
        [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (None, 2, "")],
        "id int, row_no int, note string",
    )
    with patch.object(
        guards, "materialize", side_effect=materialize
    ) as materialize_spy:
        staged_df, violation = UniqueKey("visits", ["id", "row_no"]).staged(
            materialize(df)
        )
    materialize_spy.call_args.args[0].explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (to_sorted_tuples(staged_df), violation.n_keys) == (
        [(1, 1, "a"), (1, 2, "b")],
        1,
    )


def test_duplicate_lookup_key_raises_instead_of_duplicating_events(spark, faulty):
    with pytest.raises(Exception, match="one row per drug_name"):
        REGISTRY_B.exposures(Tables(spark, faulty)).collect()


def test_rejected_delivery_is_reported_and_leaves_published_table_unchanged(
    spark, awkward, faulty, tmp_path
):
    release = Release(spark, str(tmp_path), REGISTRY_B)
    first, second, third = (
        release.offer(Tables(spark, folder)).first()
        for folder in (faulty, awkward, faulty)
    )
    assert first[:6] == (1, "refused", 3, 0, 0, 0)
    assert [tuple(violation) for violation in first.violations] == [
        ("visits_b", "one row per id and row_no", 2, '{"id":5000,"row_no":1}'),
        ("drug_classes", "one row per drug_name", 1, '{"drug_name":"never used"}'),
    ]
    assert second[:4] == (
        2,
        "published",
        0,
        assert_matches_sql(release.table.read(), ALL_DRUGS_TABLE_B, awkward),
    )
    assert (
        third[:6] == (3, "refused", 3, *second[3:6])
        and release.table.stored.version() == 1
    )
    with pytest.raises(SystemExit, match="refused"):
        main(
            [
                "release",
                "--registry",
                "B",
                "--source",
                faulty,
                "--output",
                str(tmp_path),
            ]
        )


def test_validated_delivery_is_not_reread_from_source(spark, awkward):
    cohort = REGISTRY_A.cohort(REGISTRY_A.checked(Tables(spark, awkward)))
    assert not any(awkward in file for file in cohort.table().inputFiles())


def test_monthly_job_validates_keys_and_feeds_export_and_compare(
    spark, awkward, faulty, tmp_path, capsys
):
    for registry in (REGISTRY_B, REGISTRY_A):
        cut = Cut.for_run(str(tmp_path), registry, study.CUT_DATE)
        snapshot_delivery(Tables(spark, faulty), cut)
        with pytest.raises(
            CardinalityError,
            match=f"{registry.visits_table} breaks the rule .* for 2 keys",
        ):
            run_monthly(spark, cut, study.STUDY_DRUG, lookups=faulty, check_keys=True)
        assert not drug_table(spark, cut, study.STUDY_DRUG).exists()
    snapshot_delivery(Tables(spark, awkward), cut)
    cut_args = ["--root", cut.root, "--cut-date", str(cut.cut_date)]
    table = drug_table(spark, cut, study.STUDY_DRUG)
    main(
        [
            "monthly",
            *cut_args,
            "--drug",
            study.STUDY_DRUG,
            "--lookups",
            awkward,
            "--check-keys",
        ]
    )
    assert_matches_sql(table.read(), STUDY_DRUG_TABLE, awkward)

    main(
        [
            "export",
            *cut_args,
            "--drug",
            study.STUDY_DRUG,
            "--output",
            str(tmp_path / "stata"),
            "--single-file",
        ]
    )
    export_path = capsys.readouterr().out.splitlines()[-1]
    main(
        [
            "compare",
            *cut_args,
            "--run-date",
            "2025-01-17",
            "--new",
            table.path,
            "--production",
            export_path,
        ]
    )
    report = StoredTable(spark, f"{cut.folder}/QC/comparison_2025-01-17").read()
    assert to_sorted_tuples(
        report.select("status", "n_different", "n_only_new").distinct()
    ) == [("compared", 0, 0)]


@pytest.fixture(scope="module")
def revised(tmp_path_factory) -> str:
    """Write tables for one patient whose late-arriving rows invalidate the baseline, set a new one, then add a stop."""
    exposure = {"id": 1, "generic_key": "X", "init_generic": 1}
    exposures = [
        exposure
        | {
            "generic_start_date": parse_date("2020-06-10"),
            "entered_at": datetime(2024, 1, 1),
        },
        exposure
        | {
            "generic_start_date": parse_date("2019-01-10"),
            "entered_at": datetime(2024, 3, 31, 23, 59),
        },
        exposure
        | {
            "generic_stop_date": parse_date("2020-05-01"),
            "reason_1": 4,
            "entered_at": datetime(2024, 5, 2),
        },
    ]
    visits = [
        {
            "id": 1,
            "visitdate": parse_date("2020-06-01"),
            "entered_at": datetime(2023, 1, 1),
        },
        {
            "id": 1,
            "visitdate": parse_date("2021-06-01"),
            "entered_at": datetime(2024, 2, 9),
        },
        {
            "id": 1,
            "visitdate": parse_date("2019-01-03"),
            "entered_at": datetime(2024, 4, 1),
        },
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("revised"),
        {"visits_a": visits, "exposures_a": exposures},
    )


def corrupt_other_cuts(states: CutStates, preserved_months: Container[int]) -> None:
    for file in Path(states.stored.path).rglob("*.parquet"):
        if (
            parse_date(file.parent.name.removeprefix("cut_date=")).month
            not in preserved_months
        ):
            file.write_text("made-up damage, so that opening the file fails")


def test_history_handles_out_of_order_cuts_and_prunes_partitions(
    spark, revised, tmp_path
):
    def build_history(
        start_month: int, end_month: int, protocol: Protocol | None = None
    ) -> list[tuple]:
        date_range = date(2024, start_month, 1), date(2024, end_month, 1)
        versions = run_history(
            Tables(spark, revised),
            str(tmp_path),
            REGISTRY_A,
            *date_range,
            protocol=protocol,
        )
        return to_sorted_tuples(
            versions.selectExpr(
                "version_no", "month(valid_from)", "month(valid_to)", "stop_reason_1"
            )
        )

    assert build_history(3, 5) == [(1, 3, 4, None), (2, 5, None, None)]
    with interrupted_commit("states"), pytest.raises(SimulatedJobFailure):
        build_history(3, 6)
    assert build_history(1, 7) == [(1, 2, 4, None), (2, 5, 6, None), (3, 6, None, 4)]
    states = CutStates(spark, f"{tmp_path}/A/history/states")
    assert (
        states.cuts() == [date(2024, month, 1) for month in range(1, 8)]
        and states.stored.version() == 2
    )

    corrupt_other_cuts(states, (2, 5))
    reports = create_small_dataframe(
        spark,
        [(date(2024, n, 1), n % 3) for n in range(1, 8)],
        "cut_date date, kind int",
    )
    joined = states.read().join(
        materialize(reports).where("kind = 2").hint("broadcast"), "cut_date"
    )
    assert to_sorted_tuples(
        joined.selectExpr("month(cut_date)", "year(base_visit)")
    ) == [(2, 2020), (5, 2019)]
    assert states.read([date(2024, 5, 1)]).count() == 1
    assert (
        build_history(2, 2, Protocol(cutoff_days=7)) == [(1, 2, None, None)]
        and len(states.cuts()) == 1
    )


def test_restatements_count_late_arriving_changes_and_prune_unreported_cuts(
    spark, revised, tmp_path
):
    root, july = str(tmp_path), date(2024, 7, 1)
    run_history(Tables(spark, revised), root, REGISTRY_A, date(2021, 8, 1), july)
    states = CutStates(spark, f"{root}/A/history/states")
    assert len(states.cuts()) == 36
    corrupt_other_cuts(states, (1, 2, 4, 5, 7))
    report_rows = [(date(2024, month, 1), "X") for month in (1, 2, 2, 5, 9)]
    report_rows += [
        (None, "X"),
        (date(2024, 3, 1), None),
        (date(2024, 2, 1), "never started"),
    ]
    reports = create_small_dataframe(
        spark, report_rows, "cut_date date, druggrp string"
    )
    reports.write.parquet(f"{root}/reports")

    def collect_findings(df) -> dict[int, set[str]]:
        return {
            row.cut_date.month: {name for name, n in row.asDict().items() if n == 1}
            for row in df.collect()
        }

    main(
        [
            "restate",
            "--root",
            root,
            "--cut-date",
            str(july),
            "--reports",
            f"{root}/reports",
        ]
    )
    assert collect_findings(
        StoredTable(spark, f"{Cut(root, REGISTRY_A, july).folder}/restatements").read()
    ) == {
        1: {"n_missed"},
        2: {"n_reported", "n_baseline_revised", "n_stop_missed"},
        5: {"n_reported", "n_stop_missed"},
    }
    assert collect_findings(
        compute_restatements(states, reports, date(2024, 4, 1))
    ) == {2: {"n_reported", "n_withdrawn"}}
    with pytest.raises(FileNotFoundError, match="lacks the cut 2024-08-01"):
        compute_restatements(states, reports, date(2024, 8, 1))
    with pytest.raises(FileNotFoundError, match="lacks the cut 2020-01-01"):
        compute_restatements(
            states, reports.withColumn("cut_date", lit(date(2020, 1, 1))), july
        )


def test_backfill_cuts_are_read_in_single_scan(spark, tmp_path, capsys):
    cuts = monthly_cuts(
        str(tmp_path / "2020-01-01"), REGISTRY_A, date(2024, 11, 1), date(2025, 2, 1)
    )
    for cut in cuts:
        drug_table(spark, cut, "X").replace(
            create_small_dataframe(
                spark, [(1, cut.cut_date.month)], "id int, month int"
            )
        )
    read_cuts(spark, cuts, "X").explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    drug_table(spark, cuts[1], "X").upsert(
        create_small_dataframe(spark, [(1, 0)], "id int, month int"), ["id"]
    )
    result = read_cuts(spark, cuts[:3], "X").selectExpr(
        "month(cut_date) AS cut", "month"
    )
    assert to_sorted_tuples(result) == [(1, 1), (11, 11), (12, 0)]
