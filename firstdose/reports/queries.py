"""Queries that build the study report tables from a folder of registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstdose import study
from firstdose.operators.courses import therapy_lines
from firstdose.plans.cohort import Step
from firstdose.plans.measures import covariates, followup_measures
from firstdose.plans.queries import all_drugs_cohort
from firstdose.protocol import DEFAULT_CATEGORIES
from firstdose.reports import estimates, histories, survival, usage
from firstdose.sources.tables import CURRENT_EDITION, Tables


def _read_exposures(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("exposures_a")


def _load_time_on_drug(spark: SparkSession, folder: str) -> DataFrame:
    return survival.compute_time_on_drug(all_drugs_cohort(spark, folder))


def drug_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the proportion of each drug's initiators who remain on it over time."""
    return survival.estimate_survival_curve(_load_time_on_drug(spark, folder))


def stop_cause_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cumulative incidence of stopping by drug and cause at 6, 12, 18 and 24 months."""
    return survival.estimate_cumulative_incidence(_load_time_on_drug(spark, folder))


def stop_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stops per 100 person-years by drug and initiation year, with totals."""
    return survival.compute_stop_rates(_load_time_on_drug(spark, folder))


def repeat_initiations(spark: SparkSession, folder: str) -> DataFrame:
    """Return every drug initiation, including restarts, each with its own baseline and stop date."""
    return histories.get_all_initiations(all_drugs_cohort(spark, folder))


def switch_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's chain of stops and switches, starting from the first eligible drug."""
    return histories.build_switch_chains(
        _read_exposures(spark, folder), DEFAULT_CATEGORIES
    )


def line_of_therapy(spark: SparkSession, folder: str) -> DataFrame:
    """Number each patient's eligible drugs by first start date."""
    return therapy_lines(_read_exposures(spark, folder), DEFAULT_CATEGORIES)


def top_treatment_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most common treatment sequences of two or more eligible drugs."""
    return histories.get_top_drug_sequences(
        _read_exposures(spark, folder), DEFAULT_CATEGORIES
    )


def treatment_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return continuous treatment episodes per drug, allowing gaps of up to 60 days."""
    return histories.build_treatment_episodes(_read_exposures(spark, folder))


def registry_b_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Pair Registry B's start and stop events into treatment episodes."""
    return histories.build_episodes_from_events(
        Tables(spark, folder).read("drug_events_b")
    )


def drugs_at_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's active drugs on each visit date, to distinguish monotherapy from combination therapy."""
    return usage.get_active_drugs(
        Tables(spark, folder).read("visits_a"),
        _read_exposures(spark, folder),
        DEFAULT_CATEGORIES,
    )


def monthly_patients_on_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patients taking, starting and stopping each drug per month."""
    return usage.compute_monthly_usage(
        _read_exposures(spark, folder),
        study.FIRST_REPORT_MONTH,
        study.LAST_REPORT_MONTH,
    )


def approx_patient_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct initiators by drug, by year and overall, for feasibility counts."""
    return estimates.estimate_patient_counts(_read_exposures(spark, folder))


def approx_days_to_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the time to first stop for each drug."""
    return estimates.estimate_days_to_stop_percentiles(
        _load_time_on_drug(spark, folder)
    )


def approx_cohort_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate initiator overlap for each pair of eligible drugs, to show which can be compared as separate arms."""
    return estimates.estimate_cohort_overlap(
        _read_exposures(spark, folder), DEFAULT_CATEGORIES
    )


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible sample of 25 initiators per drug for clinical chart review."""
    return estimates.sample_per_drug(
        all_drugs_cohort(spark, folder).initiators(Step.BASELINE)
    )


def bootstrap_change_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each drug's mean six-month change in patient global assessment, with a 95% bootstrap interval."""
    visits = followup_measures(all_drugs_cohort(spark, folder), ["pt_global"]).where(
        "fu_grp = 6"
    )
    return estimates.bootstrap_means(
        visits.selectExpr("druggrp", "bigint(pt_global) - base_pt_global AS change")
    )
