"""The models fitted to a folder of registry tables. Saved models and side reports go below ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstdose import study
from firstdose.models import (
    activity,
    clusters,
    early_stop,
    hazards,
    imputation,
    next_drug,
    propensity,
    raking,
)
from firstdose.models.effectiveness import compare_outcomes
from firstdose.operators.courses import therapy_lines
from firstdose.plans.measures import covariates, followup_measures, with_covariates
from firstdose.plans.queries import all_drugs_cohort
from firstdose.plans.registries import REGISTRY_A
from firstdose.protocol import DEFAULT_CATEGORIES, MONTHLY_WINDOWS
from firstdose.reports.survival import compute_time_on_drug
from firstdose.sources.tables import Tables
from firstdose.sources.workspace import new_work_folder


def _times_and_covariates(spark: SparkSession, folder: str) -> DataFrame:
    cohort = all_drugs_cohort(spark, folder)
    return with_covariates(compute_time_on_drug(cohort), cohort)


def _study_arms(spark: SparkSession, folder: str) -> DataFrame:
    drugs = study.STUDY_DRUG, study.COMPARATOR
    return propensity.build_treatment_arms(
        covariates(REGISTRY_A.cohort(Tables(spark, folder), drugs)), *drugs
    )


def followup_raking_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute raking weights that make the initiators seen at twelve months representative of their drug's cohort."""
    twelve_months = next(window for window in MONTHLY_WINDOWS if window.fu_grp == 12)
    return raking.completer_weights(all_drugs_cohort(spark, folder), twelve_months)


def early_stop_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each initiator's risk of discontinuing within a year, fitted on the training patients' baseline data."""
    return early_stop.train_and_score(
        _times_and_covariates(spark, folder), new_work_folder(spark, "early-stop")
    )


def propensity_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute propensity scores for the study drug versus the comparator, and the weights that balance the arms."""
    return propensity.weight_arms(
        _study_arms(spark, folder), new_work_folder(spark, "weighting")
    )


def propensity_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match study drug initiators 1:1 to comparator initiators on the propensity score."""
    return propensity.match_arms(
        _study_arms(spark, folder), new_work_folder(spark, "matching")
    )


def comparative_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weighted response and persistence of study drug and comparator; discontinuation counts as non-response."""
    work_folder = new_work_folder(spark, "effectiveness")
    return compare_outcomes(
        all_drugs_cohort(spark, folder), study.STUDY_DRUG, study.COMPARATOR, work_folder
    )


def stop_hazard_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate discontinuation hazard ratios for age, sex, baseline severity and prior drugs."""
    return hazards.hazard_ratios(_times_and_covariates(spark, folder))


def next_drug_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each patient's three most likely next drugs, alongside the actual next drug."""
    lines = therapy_lines(Tables(spark, folder).read("exposures_a"), DEFAULT_CATEGORIES)
    return next_drug.train_and_predict(lines, new_work_folder(spark, "next-drug"))


def response_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster initiators into four groups by the trajectory of their overall rating in the first year."""
    trajectories = clusters.rating_trajectories(all_drugs_cohort(spark, folder))
    return clusters.cluster_trajectories(
        trajectories, new_work_folder(spark, "clusters")
    )


def followup_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute response rates per drug and time point, pooled over ten imputations of the missing measures."""
    return imputation.pool_response_rates(
        imputation.impute(followup_measures(all_drugs_cohort(spark, folder)))
    )


def followup_mixed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each drug's adjusted change in disease activity, allowing for repeated visits per patient and clinic."""
    return activity.compare_drugs(
        activity.activity_changes(all_drugs_cohort(spark, folder)), study.COMPARATOR
    )
