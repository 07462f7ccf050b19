"""Entry points that run each scheduled job end to end on a folder of registry tables.

Each call writes to a new folder under ``spark.checkpoint.dir`` and returns the data read back from it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from firstdose import study
from firstdose.functions.labels import codebook_of, value_label
from firstdose.jobs.all_drugs import StackedTable, run_all_drugs
from firstdose.jobs.backfill import monthly_cuts, read_cuts, run_backfill
from firstdose.jobs.bucketing import BucketedSnapshot
from firstdose.jobs.catalog import describe_published, publish_cohorts
from firstdose.jobs.exchange import export_table
from firstdose.jobs.fixes import CorrectedExposures
from firstdose.jobs.history import CutStates, run_history
from firstdose.jobs.intake import ingest_delivery
from firstdose.jobs.monthly import build_monthly_table, run_monthly
from firstdose.jobs.pooling import pool_registries, summarise_pool
from firstdose.jobs.refresh import rebuild_patients, refresh_initiators
from firstdose.jobs.restatements import compute_restatements
from firstdose.jobs.snapshots import (
    Cut,
    describe_snapshots,
    snapshot_delivery,
    take_snapshots,
)
from firstdose.layout import VISIT_KEY
from firstdose.plans.registries import REGISTRIES, REGISTRY_A, REGISTRY_B
from firstdose.sources.store import publish
from firstdose.sources.tables import CURRENT_EDITION, Tables, codebook_to_dataframe
from firstdose.sources.workspace import materialize, new_work_folder


def registry_a_initiators(spark: SparkSession, folder: str) -> DataFrame:
    """Registry A's month: file the delivery under its cut, then build and store the study drug's initiator table."""
    cut = Cut(new_work_folder(spark, "monthly"), REGISTRY_A, study.CUT_DATE)
    snapshot_delivery(Tables(spark, folder), cut)
    return run_monthly(spark, cut, study.STUDY_DRUG, lookups=folder)


def registry_b_initiators(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot registry B's monthly delivery, then build its study drug's initiator table from the raw events."""
    cut = Cut(new_work_folder(spark, "monthly"), REGISTRY_B, study.CUT_DATE_B)
    snapshot_delivery(Tables(spark, folder), cut)
    return build_monthly_table(spark, cut, study.STUDY_DRUG_B, lookups=folder)


def all_initiators_a(spark: SparkSession, folder: str) -> DataFrame:
    """Registry A's stored, labelled initiator table for every drug name that occurs."""
    cut = Cut(new_work_folder(spark, "all-drugs"), REGISTRY_A, study.CUT_DATE)
    return run_all_drugs(spark, cut, source=Tables(spark, folder))


def all_initiators_b(spark: SparkSession, folder: str) -> DataFrame:
    """Registry B's stored initiator table for every listed biologic or targeted drug."""
    cut = Cut(new_work_folder(spark, "all-drugs"), REGISTRY_B, study.CUT_DATE_B)
    return run_all_drugs(spark, cut, source=Tables(spark, folder), edition=None)


def initiator_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The codebook of the study drug's initiator table: the labels that it carries once stored and read back."""
    df = REGISTRY_A.cohort(
        Tables(spark, folder), study.STUDY_DRUG, edition=CURRENT_EDITION
    ).table()
    return codebook_to_dataframe(
        spark, codebook_of(publish(df, new_work_folder(spark, "labelled")))
    )


def monthly_snapshot_store(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot both registries for three run dates and list the contents of each snapshot folder."""
    root = new_work_folder(spark, "snapshots")
    cuts = [
        Cut.for_run(root, registry, run_date)
        for registry in REGISTRIES.values()
        for run_date in study.RUN_DATES
    ]
    take_snapshots(Tables(spark, folder), cuts)
    return describe_snapshots(spark, cuts)


def visit_delivery_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest registry B's visits and return each row's parsed date and status (accepted or the rejection reason)."""
    return ingest_delivery(
        Tables(spark, folder).read("visits_b"), new_work_folder(spark, "intake")
    )


def monthly_initiator_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the previous cut's all-drug table, merge in the rows entered since, and return the change log."""
    tables = Tables(spark, folder)
    root = new_work_folder(spark, "refresh")
    table = StackedTable(spark, f"{root}/all_initiators")
    table.replace(REGISTRY_A.cohort(tables.as_of(study.PREVIOUS_CUT_DATE)).table())
    return refresh_initiators(
        table, REGISTRY_A.cohort(tables), study.PREVIOUS_CUT_DATE, f"{root}/changes"
    )


def initiator_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the study drug's table for recent cuts and count the cohort changes between them."""
    tables = Tables(spark, folder)
    root = new_work_folder(spark, "backfill")
    return run_backfill(
        tables,
        root,
        REGISTRY_A,
        study.STUDY_DRUG,
        study.FIRST_BACKFILL_CUT,
        study.CUT_DATE,
    )


def study_protocol_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the labelled all-drug table for recent cuts using a study-specific protocol."""
    tables = Tables(spark, folder)
    root = new_work_folder(spark, "study")
    date_range = study.FIRST_STRICT_CUT, study.CUT_DATE
    run_backfill(
        tables,
        root,
        REGISTRY_A,
        None,
        *date_range,
        protocol=study.STRICT_PROTOCOL,
        edition=CURRENT_EDITION,
    )
    return read_cuts(spark, monthly_cuts(root, REGISTRY_A, *date_range), None)


def exposure_fix_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return registry A's exposures after applying the clinics' corrections and withdrawals."""
    tables = Tables(spark, folder)
    corrected = CorrectedExposures(spark, new_work_folder(spark, "fixes"))
    corrected.start_from(tables.read("exposures_a"))
    corrected.merge(tables.read("exposure_fixes"))
    return corrected.exposures.read().drop("entered_at")


def exposure_fix_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate the clinics' corrections to the stored all-drug table and return the change log."""
    tables = Tables(spark, folder)
    root = new_work_folder(spark, "fix-impact")
    cohort = REGISTRY_A.cohort(tables)
    table = StackedTable(spark, f"{root}/all_initiators")
    table.replace(cohort.table())
    corrected = CorrectedExposures(spark, root)
    corrected.start_from(cohort.exposures)
    corrected.merge(tables.read("exposure_fixes"))
    affected_df = corrected.touched_patients(cohort.exposures)
    return rebuild_patients(
        table,
        replace(cohort, exposures=corrected.exposures.read()),
        affected_df,
        f"{root}/changes",
    )


def cohort_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the baseline cohorts of the study's listed drugs as views, and describe each view."""
    cohort = REGISTRY_A.cohort(Tables(spark, folder))
    return describe_published(
        spark,
        publish_cohorts(
            cohort, study.PUBLISHED_DRUGS, new_work_folder(spark, "catalog")
        ),
    )


def pooled_registry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the union of both registries' all-drug tables, and count initiators and outcomes by registry and year."""
    cohorts = {
        name: registry.cohort(Tables(spark, folder))
        for name, registry in REGISTRIES.items()
    }
    return summarise_pool(pool_registries(cohorts, new_work_folder(spark, "pooled")))


def stata_initiator_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the study drug's table to Stata and read it back, decoding two reason columns with the files' labels."""
    df = materialize(
        REGISTRY_A.cohort(
            Tables(spark, folder), study.STUDY_DRUG, edition=CURRENT_EDITION
        ).table()
    )
    exported_df = export_table(df, new_work_folder(spark, "stata"), order=VISIT_KEY)
    reason_columns = {
        "prev_reason_text": "base_prev_reason_1",
        "stop_reason_text": "stop_reason_1",
    }
    return exported_df.withColumns(
        {
            name: value_label(exported_df, source)
            for name, source in reason_columns.items()
        }
    )


def initiator_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each initiator's state over three years of monthly cuts, with its validity range."""
    tables = Tables(spark, folder)
    root = new_work_folder(spark, "history")
    return run_history(
        tables, root, REGISTRY_A, study.FIRST_HISTORY_CUT, study.CUT_DATE
    )


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Write three years of cuts and count the initiators changed by late-arriving rows in each drug's past reports."""
    cohort = REGISTRY_A.cohort(Tables(spark, folder))
    root = new_work_folder(spark, "restatements")
    states = CutStates(spark, root)
    cuts = monthly_cuts(root, REGISTRY_A, study.FIRST_HISTORY_CUT, study.CUT_DATE)
    states.add(cohort, (cut.cut_date for cut in cuts))
    drugs_df = cohort.drug_records().select("druggrp").distinct()
    reports_df = drugs_df.withColumn(
        "cut_date", explode(lit(list(study.REPORTED_CUTS)))
    )
    return compute_restatements(states, reports_df, study.CUT_DATE)


def bucketed_initiators(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket registry A by patient and build its all-drug table without shuffling rows of non-skewed patients."""
    snapshot = BucketedSnapshot(spark, new_work_folder(spark, "bucketed"))
    snapshot.store(REGISTRY_A.cohort(Tables(spark, folder), edition=CURRENT_EDITION))
    return snapshot.table(protocol=REGISTRY_A.protocol)
