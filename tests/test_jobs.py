"""Tests for scheduled job outputs, failure recovery and idempotency."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from zlib import crc32

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import col, lit

from firstdose import (
    REGISTRY_A,
    REGISTRY_B,
    FollowupWindow,
    Protocol,
    SchemaError,
    StoredTable,
    Tables,
    baseline_visits,
    codebook_of,
    study,
)
from firstdose.cli import main
from firstdose.jobs import sql
from firstdose.jobs.all_drugs import StackedTable, all_drugs_table, run_all_drugs
from firstdose.jobs.backfill import monthly_cuts, read_cut, run_backfill
from firstdose.jobs.catalog import publish_cohorts
from firstdose.jobs.fixes import CorrectedExposures
from firstdose.jobs.intake import ingest_delivery
from firstdose.jobs.monthly import FILE_FORMATS, drug_table, run_monthly
from firstdose.jobs.refresh import refresh_initiators
from firstdose.jobs.snapshots import Cut, snapshot_delivery, take_snapshots
from firstdose.plans.sql import ALL_DRUGS_TABLE_A, BASELINE_COHORT, STUDY_DRUG_TABLE
from firstdose.quality.sql import EXPOSURE_RULE_VIOLATIONS
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_tables_equal,
    interrupted_commit,
    to_sorted_tuples,
)


@pytest.fixture
def cut(tmp_path):
    return Cut(str(tmp_path), REGISTRY_A, study.CUT_DATE)


def stored(spark, *path_parts):
    return StoredTable(spark, str(Path(*path_parts))).read()


def test_run_date_resolves_to_monthly_cut():
    assert (
        Cut.for_run("/r", REGISTRY_A, date(2024, 12, 3)).folder
        == "/r/A/2024/2024-12-01"
    )
    assert (
        Cut.for_run("/r", REGISTRY_B, date(2024, 12, 3)).folder
        == "/r/B/2024/2024-12-05"
    )


def test_overwriting_snapshot_preserves_other_snapshots(
    spark, awkward, empty, tmp_path
):
    november, december = monthly_cuts(
        str(tmp_path), REGISTRY_A, date(2024, 11, 1), date(2024, 12, 1)
    )
    take_snapshots(Tables(spark, awkward), [november, december])
    take_snapshots(Tables(spark, empty), [november])
    assert november.tables(spark).read("visits_a").isEmpty()
    assert_matches_sql(
        december.tables(spark).read("visits_a"),
        "FROM visits_a WHERE entered_at < '2024-12-01'",
        awkward,
    )


def test_monthly_job_overwrites_both_formats_with_sorted_labelled_output(
    spark, awkward, cut
):
    snapshot_delivery(Tables(spark, awkward), cut)
    run_monthly(
        spark, cut, study.STUDY_DRUG, protocol=Protocol(cutoff_days=0), lookups=awkward
    )
    run_monthly(spark, cut, study.STUDY_DRUG, lookups=awkward)
    for file_format in FILE_FORMATS:
        table = drug_table(spark, cut, study.STUDY_DRUG, file_format)
        assert_matches_sql(table.read(), STUDY_DRUG_TABLE, awkward)
        assert codebook_of(table.read())["stop_reason_1"].variable.startswith(
            "First stop reason 1 for"
        )
        (folder,) = table.folders()
        in_file_order = ds.dataset(folder, format=file_format).to_table(
            columns=["id", "visitdate"]
        )
        assert in_file_order == in_file_order.sort_by(
            [("id", "ascending"), ("visitdate", "ascending")]
        )


def test_stacked_table_prunes_and_overwrites_partitions_by_drug(
    spark, awkward, empty, cut
):
    run_all_drugs(spark, cut, source=Tables(spark, awkward))
    table = all_drugs_table(spark, cut)
    assert_matches_sql(
        table.read(""), f"FROM ({ALL_DRUGS_TABLE_A}) WHERE druggrp = ''", awkward
    )

    other_drugs_sql = (
        f"FROM ({ALL_DRUGS_TABLE_A}) WHERE druggrp NOT IN ('zelvoratinib', '')"
    )
    assert_matches_sql(
        run_all_drugs(spark, cut, [study.STUDY_DRUG, ""], source=Tables(spark, empty)),
        other_drugs_sql,
        awkward,
    )
    run_all_drugs(spark, cut, [study.STUDY_DRUG, ""], source=Tables(spark, awkward))
    table.stored.compact()
    assert_matches_sql(table.read(), ALL_DRUGS_TABLE_A, awkward)
    assert "stop_reason_1" in codebook_of(table.read())

    # Corrupt another drug's files to verify that partition pruning skips them.
    other_files = list(
        Path(table.stored.path).rglob(f"*={crc32(b'altrevomab')}/*.parquet")
    )
    assert other_files
    for file in other_files:
        file.write_text("not Parquet")
    assert_matches_sql(table.read(study.STUDY_DRUG), STUDY_DRUG_TABLE, awkward)


def test_refresh_recovers_from_failure_and_is_idempotent(spark, awkward, tmp_path):
    source = Tables(spark, awkward)
    target = StackedTable(spark, str(tmp_path / "table"))
    target.replace(REGISTRY_A.cohort(source.as_of(study.PREVIOUS_CUT_DATE)).table())
    before_df = target.read()

    def refresh():
        return refresh_initiators(
            target,
            REGISTRY_A.cohort(source),
            study.PREVIOUS_CUT_DATE,
            str(tmp_path / "log"),
        )

    with interrupted_commit("/table"), pytest.raises(SimulatedJobFailure):
        refresh()
    assert_tables_equal(target.read(), before_df)
    assert {kind for (kind,) in to_sorted_tuples(refresh().select("change_kind"))} == {
        "insert",
        "update",
        "delete",
    }
    assert refresh().isEmpty()
    assert_matches_sql(target.read(), ALL_DRUGS_TABLE_A, awkward)
    assert_matches_sql(
        stored(spark, tmp_path, "log", "to_version_2"), sql.REFRESH_CHANGE_LOG, awkward
    )


def test_backfill_retry_rewrites_only_uncommitted_cut(spark, awkward, tmp_path):
    date_range = (study.FIRST_BACKFILL_CUT, study.CUT_DATE)
    tables = [
        drug_table(spark, cut, study.STUDY_DRUG)
        for cut in monthly_cuts(str(tmp_path), REGISTRY_A, *date_range)
    ]

    def backfill():
        return run_backfill(
            Tables(spark, awkward),
            str(tmp_path),
            REGISTRY_A,
            study.STUDY_DRUG,
            *date_range,
        )

    with interrupted_commit("2024-12-01"), pytest.raises(SimulatedJobFailure):
        backfill()
    assert [table.version() for table in tables] == [1, 1, 0, 1]
    assert_matches_sql(backfill(), sql.BACKFILL_SUMMARY, awkward)
    assert [table.version() for table in tables] == [1, 1, 1, 1]


def test_jobs_apply_custom_protocol_without_mixing_protocols(spark, awkward, cut):
    source = Tables(spark, awkward)
    drug = study.STUDY_DRUG
    strict_protocol = study.STRICT_PROTOCOL
    all_drugs_sql = f"SELECT * EXCLUDE (cut_date) FROM ({sql.STRICT_PROTOCOL_TABLES}) WHERE cut_date = '{cut.cut_date}'"
    single_drug_sql = f"{all_drugs_sql} AND druggrp = '{drug}'"
    table = all_drugs_table(spark, cut)

    def backfill(drugs, protocol):
        run_backfill(
            source,
            cut.root,
            REGISTRY_A,
            drugs,
            cut.cut_date,
            cut.cut_date,
            protocol=protocol,
        )
        return read_cut(spark, cut, drugs)

    backfill(None, None)
    rebuilt_df = run_all_drugs(
        spark, cut, [drug], protocol=strict_protocol, source=source.as_of(cut.cut_date)
    )
    assert assert_matches_sql(rebuilt_df, single_drug_sql, awkward) > 0
    for _ in range(2):
        assert_matches_sql(backfill(None, strict_protocol), all_drugs_sql, awkward)
    for drugs in (drug, [drug]):
        assert_matches_sql(backfill(drugs, strict_protocol), single_drug_sql, awkward)
    assert (table.stored.version(), table.protocol()) == (3, strict_protocol)


def test_baseline_visits_does_not_require_row_numbers(spark, awkward):
    file_backed_dfs = [
        Tables(spark, awkward).read(name).drop("row_no")
        for name in ("visits_a", "exposures_a")
    ]
    visits_df, exposures_df = (
        spark.createDataFrame(df.toArrow(), df.schema) for df in file_backed_dfs
    )
    assert (
        assert_matches_sql(
            baseline_visits(visits_df, exposures_df, study.STUDY_DRUG),
            BASELINE_COHORT,
            awkward,
        )
        > 0
    )

    expected_sql = f"""
    SELECT c.*, (
        SELECT min(file_row_number) + 1 FROM read_parquet('{awkward}/visits_a.parquet', file_row_number = true) v
        WHERE v.id = c.id AND v.visitdate = c.visitdate
            AND v.indexn IS NOT DISTINCT FROM c.indexn AND v.index_total IS NOT DISTINCT FROM c.index_total
    ) AS place FROM ({BASELINE_COHORT}) c
    """
    baseline_df = baseline_visits(*file_backed_dfs, study.STUDY_DRUG)
    assert_matches_sql(
        baseline_df.withColumn("place", col("row_no")).drop("row_no"),
        expected_sql,
        awkward,
    )


def test_merge_handles_out_of_order_fixes_replays_and_failed_commits(
    spark, awkward, tmp_path
):
    exposures_df, fixes_df = (
        Tables(spark, awkward).read(name) for name in ("exposures_a", "exposure_fixes")
    )
    corrected = CorrectedExposures(spark, str(tmp_path))
    corrected.start_from(exposures_df)
    with interrupted_commit("/exposures"), pytest.raises(SimulatedJobFailure):
        corrected.merge(fixes_df.where("fix_id % 2 = 0"))
    assert_tables_equal(corrected.exposures.read().drop("fix_id"), exposures_df)
    for remainder in (1, 0, 1):
        corrected.merge(fixes_df.where(col("fix_id") % 2 == remainder))
    assert_matches_sql(
        corrected.exposures.read().drop("entered_at"), sql.CORRECTED_EXPOSURES, awkward
    )
    valid_fixes_sql = "FROM exposure_fixes WHERE row_no IS NOT NULL AND fix_kind IN ('put', 'withdraw')"
    assert (
        assert_matches_sql(
            corrected.quarantine.read(),
            f"FROM exposure_fixes EXCEPT {valid_fixes_sql}",
            awkward,
        )
        > 0
    )
    with pytest.raises(FileExistsError):
        corrected.start_from(exposures_df)


def test_intake_preserves_raw_date_strings_in_quarantine(spark, awkward, tmp_path):
    delivery_df = Tables(spark, awkward).read("visits_b")
    with pytest.raises(SchemaError, match="'indexn' is missing"):
        ingest_delivery(delivery_df.drop("indexn"), str(tmp_path))
    main(
        [
            "intake",
            "--delivery",
            f"{awkward}/visits_b.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    valid_df = stored(spark, tmp_path, "visits")
    quarantine_df = stored(spark, tmp_path, "quarantine")
    assert (valid_df.columns, dict(valid_df.dtypes)["visitdate"]) == (
        delivery_df.columns,
        "date",
    )
    rejected_df = delivery_df.join(valid_df, "row_no", "left_anti").select(
        "row_no", col("visitdate").alias("visitdate_text")
    )
    assert_tables_equal(quarantine_df.select("row_no", "visitdate_text"), rejected_df)


def test_validation_writes_invalid_rows_and_counts_per_rule(spark, awkward, tmp_path):
    main(["validate", "--source", awkward, "--output", str(tmp_path)])
    rule_counts_sql = f"SELECT rule_name, count(*) AS n_rows FROM ({EXPOSURE_RULE_VIOLATIONS}) GROUP BY ALL"
    assert_matches_sql(stored(spark, tmp_path, "rule_counts"), rule_counts_sql, awkward)
    invalid_rows_sql = (
        f"FROM exposures_a SEMI JOIN ({EXPOSURE_RULE_VIOLATIONS}) USING (row_no)"
    )
    assert_matches_sql(
        stored(spark, tmp_path, "offending_rows").drop("rules"),
        invalid_rows_sql,
        awkward,
    )


def test_republishing_replaces_existing_cohort(spark, awkward, empty, tmp_path):
    def publish(folder, *drugs):
        return publish_cohorts(
            REGISTRY_A.cohort(Tables(spark, folder)), drugs, str(tmp_path)
        )

    assert publish(awkward, "hurvéxomab", "250") == {
        "hurvéxomab": "hurv_xomab_base_visit",
        "250": "250_base_visit",
    }
    assert not spark.sql("SELECT * FROM hurv_xomab_base_visit").isEmpty()
    publish(empty, "hurvéxomab")
    assert spark.table("hurv_xomab_base_visit").isEmpty()
    assert not spark.table("250_base_visit").isEmpty()
    with pytest.raises(ValueError, match="under one name"):
        publish(awkward, "a-b", "A b")


def test_cli_runs_monthly_pipeline_end_to_end(spark, awkward, tmp_path):
    cut = Cut(str(tmp_path), REGISTRY_A, study.PREVIOUS_CUT_DATE)
    common_args = ["--root", cut.root, "--run-date", "2024-12-17"]
    main(["snapshot", *common_args, "--source", awkward])

    study_args = [
        "--drug",
        "250",
        "--cutoff-days",
        "30",
        "--categories",
        "100",
        "--windows",
        "3:60:120:90",
    ]
    main(["monthly", *common_args, "--lookups", awkward, *study_args])
    protocol = Protocol(30, [100], [FollowupWindow(3, 60, 120, 90)])
    assert_tables_equal(
        drug_table(spark, cut, "250").read(),
        REGISTRY_A.cohort(cut.tables(spark), "250", protocol=protocol).table(),
    )

    main(["all-drugs", *common_args, "--lookups", awkward])
    production_df = (
        all_drugs_table(spark, cut).read().withColumnRenamed("id", "subject_number")
    )
    production_df.withColumn("stop_reason_1", lit("text")).write.parquet(
        str(tmp_path / "production")
    )
    main(["compare", *common_args, "--production", str(tmp_path / "production")])
    report_df = stored(spark, cut.folder, "QC", "comparison_2024-12-17")
    mismatches_df = report_df.where(
        "error_code != 0 OR n_different > 0 OR label_conflict"
    )
    assert to_sorted_tuples(
        mismatches_df.select(
            "column_name",
            "error_code",
            "label_conflict",
            "production_path",
            "key_columns",
            "report_date",
        )
    ) == [
        (
            "stop_reason_1",
            106,
            True,
            str(tmp_path / "production"),
            ["id", "druggrp", "visitdate"],
            date(2024, 12, 17),
        )
    ]

    main(["refresh", *common_args, "--source", awkward])
    assert_matches_sql(all_drugs_table(spark, cut).read(), ALL_DRUGS_TABLE_A, awkward)


def test_cli_runs_backfill_and_fixes(spark, awkward, tmp_path):
    date_range_args = ["--first-cut", "2025-01-05", "--last-cut", "2025-01-05"]
    main(
        [
            "backfill",
            "--root",
            str(tmp_path),
            "--registry",
            "B",
            "--source",
            awkward,
            "--drugs",
            "ondrevel",
            *date_range_args,
        ]
    )
    expected_df = REGISTRY_B.cohort(Tables(spark, awkward), "ondrevel").table()
    assert_tables_equal(
        drug_table(
            spark, Cut(str(tmp_path), REGISTRY_B, study.CUT_DATE_B), "ondrevel"
        ).read(),
        expected_df,
    )
    main(["fixes", "--source", awkward, "--output", str(tmp_path)])
    assert_matches_sql(
        stored(spark, tmp_path, "exposures").drop("entered_at"),
        sql.CORRECTED_EXPOSURES,
        awkward,
    )
