"""Pre-filter a cohort's inputs to the relevant patients before the steps shuffle them.

This reads the inputs once and materializes the filtered rows, so it pays off when the filter is highly selective or
the cohort is built several times.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from firstdose.operators.baseline import is_initiation
from firstdose.operators.joins import filter_to_patients
from firstdose.plans.cohort import Cohort
from firstdose.sources.workspace import materialize, run_concurrently


def restrict_to_patients(
    cohort: Cohort, patients: DataFrame, carry: Sequence[str] = ()
) -> Cohort:
    """Filter the cohort to the distinct, materialized ``patients``, keeping only the layout and ``carry`` columns."""
    required_columns = cohort.layout.names() | set(carry)

    def filter_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(
            filter_to_patients(
                df.drop(*(name for name in df.columns if name not in required_columns)),
                patients,
            )
        )

    jobs = (
        partial(filter_and_materialize, cohort.layout.numbered(df))
        for df in (cohort.visits, cohort.exposures)
    )
    visits, exposures = run_concurrently(patients.sparkSession, jobs)
    return replace(cohort, visits=visits, exposures=exposures)


def restrict_to_initiators(cohort: Cohort, carry: Sequence[str] = ()) -> Cohort:
    """Return an equivalent cohort with its inputs filtered to patients who initiate one of its drugs."""
    patients = materialize(
        cohort.drug_records().where(is_initiation()).select("id").distinct()
    )
    return replace(restrict_to_patients(cohort, patients, carry), narrowed=True)
