"""The audits run on a folder of registry tables. Those that keep a report write it below ``spark.checkpoint.dir``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from firstdose import study
from firstdose.functions.labels import Labels
from firstdose.operators.compare import Comparison, with_patient_id
from firstdose.operators.recode import recode_crosstab
from firstdose.plans.queries import all_drugs_cohort
from firstdose.protocol import DEFAULT_WINDOWS, MONTHLY_WINDOWS
from firstdose.quality import anchoring, followup, reconciling, records, spelling
from firstdose.sources.store import publish
from firstdose.sources.tables import CURRENT_EDITION, LEGACY_EDITION, Tables
from firstdose.sources.workspace import new_work_folder


def _visit_comparison(tables: Tables) -> Comparison:
    return Comparison(
        tables.read("visits_a"),
        with_patient_id(tables.read("legacy_visits")),
        ("id", "visitdate"),
    )


def legacy_visit_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Compare current and legacy visits column by column: presence, type, label and value mismatches."""
    tables = Tables(spark, folder)
    current, legacy = (
        {name: Labels(text) for name, text in tables.variable_labels(edition).items()}
        for edition in (CURRENT_EDITION, LEGACY_EDITION)
    )
    return publish(
        _visit_comparison(tables).summary((current, legacy)),
        new_work_folder(spark, "visit-comparison"),
    )


def legacy_visit_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return every visit and value that differs between the current and legacy visit tables."""
    return _visit_comparison(Tables(spark, folder)).differences()


def reason_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate registry B's first reason code against its derived category to verify the recode."""
    return recode_crosstab(Tables(spark, folder).read("drug_events_b"))


def unlisted_drug_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return registry B's drug names that fall back to the default class, with a suggested lookup table match."""
    tables = Tables(spark, folder)
    return spelling.find_unlisted_drug_names(
        tables.read("drug_events_b"), tables.read("drug_classes")
    )


def exposure_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate registry A's exposure records, returning one row per record and violated rule."""
    tables = Tables(spark, folder)
    report_folder = new_work_folder(spark, "validation")
    return records.validate_exposures(
        tables.read("exposures_a"), tables.value_labels(), report_folder
    )


def site_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize invalid, duplicate and late-arriving visit records per site and year."""
    return records.compute_site_quality_metrics(Tables(spark, folder).read("visits_a"))


def repeated_compare_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (patient, drug, visit date) keys in the all-drug initiator table."""
    return anchoring.find_duplicate_keys(all_drugs_cohort(spark, folder))


def baseline_anchor_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rule that selected each first initiation's baseline visit, or the reason it has none."""
    return anchoring.anchor_audit(all_drugs_cohort(spark, folder))


def baseline_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each initiation's candidate baseline dates, ranked by preference."""
    return anchoring.ranked_candidates(all_drugs_cohort(spark, folder))


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patients remaining per drug after each cohort rule."""
    return anchoring.attrition(all_drugs_cohort(spark, folder))


def baseline_cutoff_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each drug's cohort size and mean baseline lookback vary with the cutoff."""
    return anchoring.cutoff_sensitivity(all_drugs_cohort(spark, folder))


def followup_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rule that selected each follow-up visit."""
    return followup.rule_audit(all_drugs_cohort(spark, folder))


def window_bounds_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the follow-up visits that differ between the default windows and those of the monthly jobs."""
    definitions = {"default": DEFAULT_WINDOWS, "monthly": MONTHLY_WINDOWS}
    return followup.compare_window_definitions(
        all_drugs_cohort(spark, folder), definitions
    )


def stop_timing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delay from each first stop to the next visit, flagging stops before initiation or without one."""
    return followup.stop_timing(all_drugs_cohort(spark, folder))


def followup_due_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the initiators that sites should contact: those with no visit in a window open on the data cut date."""
    return followup.due_list(all_drugs_cohort(spark, folder), study.CUT_DATE)


def legacy_cohort_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the baseline cohorts built from current and legacy visits, reporting differences per initiator."""
    current_cohort = all_drugs_cohort(spark, folder)
    legacy_cohort = replace(
        current_cohort,
        visits=with_patient_id(Tables(spark, folder).read("legacy_visits")),
    )
    return reconciling.reconcile_cohorts(
        current_cohort, legacy_cohort, new_work_folder(spark, "reconciliation")
    )
