"""Queries that run the cohort steps on a folder of registry tables using the default study parameters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from firstdose import study
from firstdose.functions.labels import replace_codes_with_labels
from firstdose.layout import MEASURES, REASONS, VISIT_KEY, Layout
from firstdose.operators.baseline import BASELINE_COLUMNS
from firstdose.operators.followup import FOLLOWUP_COLUMNS, add_followup_visits
from firstdose.operators.prior import add_prior_therapy, collapse_exposures
from firstdose.operators.stops import add_first_stop
from firstdose.operators.switches import SWITCH_COLUMNS, add_first_switch
from firstdose.plans.cohort import Cohort, Step, baseline_visits
from firstdose.plans.intervals import treatment_intervals
from firstdose.plans.measures import covariates
from firstdose.plans.registries import REGISTRY_A, REGISTRY_B
from firstdose.protocol import MONTHLY_WINDOWS, Protocol
from firstdose.sources.tables import CURRENT_EDITION, Tables
from firstdose.sources.workspace import materialize


def all_drugs_cohort(spark: SparkSession, folder: str) -> Cohort:
    """Build registry A's all-drug cohort under the monthly protocol. Most reports start from this cohort."""
    return REGISTRY_A.cohort(Tables(spark, folder))


def _study_cohort(
    spark: SparkSession,
    folder: str,
    protocol: Protocol = Protocol(),
    edition: str | None = None,
) -> Cohort:
    return REGISTRY_A.cohort(
        Tables(spark, folder), study.STUDY_DRUG, protocol=protocol, edition=edition
    )


def baseline_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the visits on or after baseline for each initiator of the study drug."""
    tables = Tables(spark, folder)
    return baseline_visits(
        tables.read("visits_a"), tables.read("exposures_a"), study.STUDY_DRUG
    ).drop("row_no")


def prior_therapy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline cohort with the last eligible drug started before initiation and its labelled reasons."""
    return _study_cohort(spark, folder, edition=CURRENT_EDITION).table(Step.PRIOR)


def first_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline cohort with the study drug's first stop, populated for visits on or after the stop date."""
    return _study_cohort(spark, folder, edition=CURRENT_EDITION).table(Step.STOP)


def first_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline cohort with the first switch to another eligible drug on or after the stop date."""
    return (
        _study_cohort(spark, folder)
        .table(Step.SWITCH)
        .select(*BASELINE_COLUMNS, "first_stop_date", *SWITCH_COLUMNS)
    )


def followup_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline cohort with the 6, 12, 18 and 24-month visits selected using the default windows."""
    cohort_df = _study_cohort(spark, folder).table(Step.FOLLOWUP)
    return cohort_df.select(*BASELINE_COLUMNS, "first_stop_date", *FOLLOWUP_COLUMNS)


def followup_overlapping_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Select follow-up visits using the wide windows. A visit selected by two windows appears once per window."""
    cohort_df = _study_cohort(
        spark, folder, Protocol(windows=study.WIDE_WINDOWS)
    ).table(Step.FOLLOWUP)
    return cohort_df.select(*BASELINE_COLUMNS, "first_stop_date", *FOLLOWUP_COLUMNS)


def stepwise_initiators(spark: SparkSession, folder: str) -> DataFrame:
    """The study drug's initiator table built one step at a time, as an analyst who works between the steps does.

    Each step reads its input twice, so the table is saved after every other one to keep the plan small.
    """
    cohort = _study_cohort(spark, folder, edition=CURRENT_EDITION)
    cohort_df = materialize(
        baseline_visits(cohort.visits, cohort.exposures, study.STUDY_DRUG)
    )
    cohort_df = add_prior_therapy(cohort_df, cohort.exposures)
    cohort_df = materialize(
        add_first_stop(cohort_df, cohort.exposures, study.STUDY_DRUG)
    )
    cohort_df = add_first_switch(cohort_df, cohort.exposures)
    return add_followup_visits(cohort_df, MONTHLY_WINDOWS).drop("row_no")


def decoded_initiators(spark: SparkSession, folder: str) -> DataFrame:
    """The study drug's initiator table with its reasons in words, for spreadsheets and other tools without labels."""
    cohort_df = _study_cohort(
        spark, folder, REGISTRY_A.protocol, CURRENT_EDITION
    ).table()
    return replace_codes_with_labels(
        cohort_df,
        (prefix + reason for prefix in ("base_prev_", "stop_") for reason in REASONS),
    )


def initiation_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each first initiation with its first stop and switch from the drug records, regardless of visits."""
    initiations = all_drugs_cohort(spark, folder).initiations(Step.SWITCH)
    return initiations.selectExpr(
        *("id", "druggrp", "init_date"),
        *(
            "stop.generic_stop_date AS first_stop_date",
            "stop.reason_1 AS stop_reason_1",
        ),
        *(
            "switch.generic_key AS switchname",
            "switch.switch_date AS switch_start_date",
        ),
    )


def first_stop_any_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Add the patient's first stop of any drug to every raw visit record, including invalid records."""
    tables = Tables(spark, folder)
    return add_first_stop(
        tables.read("visits_a").select("row_no", "id", "visitdate"),
        tables.read("exposures_a"),
    )


def first_stop_drug_family(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comparator's baseline cohort with the first stop of that drug or any of its biosimilars."""
    tables = Tables(spark, folder)
    exposures = tables.read("exposures_a")
    baseline_df = baseline_visits(tables.read("visits_a"), exposures, study.COMPARATOR)
    return add_first_stop(baseline_df, exposures, study.COMPARATOR_FAMILY).drop(
        "row_no"
    )


def prior_therapy_at_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw visit record with the last eligible drug started before that visit."""
    tables = Tables(spark, folder)
    visits = tables.read("visits_a").select("row_no", "id", "visitdate")
    return add_prior_therapy(
        visits, tables.read("exposures_a"), layout=Layout(init_date="visitdate")
    )


def class_initiators(spark: SparkSession, folder: str) -> DataFrame:
    """The initiator table by drug class: the class code plays the role of the drug's name in every step."""
    class_codes = [str(category) for category in REGISTRY_A.protocol.categories]
    class_registry = replace(REGISTRY_A, layout=Layout(generic_key="drug_category"))
    return class_registry.cohort(Tables(spark, folder), class_codes).table()


def exposure_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate exposure records to one row per eligible course, keeping the last non-null reasons."""
    return collapse_exposures(Tables(spark, folder).read("exposures_a"))


def registry_b_exposure_prep(spark: SparkSession, folder: str) -> DataFrame:
    """Return registry B's drug events with class, reason categories, and start/stop dates instead of markers."""
    return REGISTRY_B.exposures(Tables(spark, folder)).drop("st", "stp", "entered_at")


def baseline_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the study drug's initiator rows with the clinical measures at each visit and at baseline."""
    cohort_df = _study_cohort(spark, folder, REGISTRY_A.protocol).table(
        Step.FOLLOWUP, measures=MEASURES
    )
    return cohort_df.select(
        *VISIT_KEY,
        "base_visit",
        "fu_grp",
        *MEASURES,
        *(f"base_{name}" for name in MEASURES),
    )


def baseline_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of baseline characteristics and treatment history per initiator of any drug."""
    return covariates(all_drugs_cohort(spark, folder))


def followup_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Split each initiator's follow-up into intervals with treatment states and forward-filled measures."""
    return treatment_intervals(all_drugs_cohort(spark, folder))
