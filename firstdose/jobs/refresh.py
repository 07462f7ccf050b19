"""Bringing the stacked initiator table up to date without rebuilding it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from firstdose.functions.dates import entered_before
from firstdose.jobs.all_drugs import StackedTable
from firstdose.operators.compare import changed_rows, deleted_rows, upserted_rows
from firstdose.operators.joins import filter_to_patients
from firstdose.plans.cohort import ROW_KEY, Cohort
from firstdose.plans.narrowing import restrict_to_patients
from firstdose.sources.store import publish
from firstdose.sources.workspace import materialize


def refresh_initiators(
    table: StackedTable, cohort: Cohort, since: date, log_folder: str
) -> DataFrame:
    """Apply the rows entered on or after ``since`` to the stored table and return the change log."""
    visits_df, exposures_df = (
        df.where(~entered_before(since)).select("id")
        for df in (cohort.visits, cohort.exposures)
    )
    return rebuild_patients(table, cohort, visits_df.union(exposures_df), log_folder)


def rebuild_patients(
    table: StackedTable, cohort: Cohort, affected_df: DataFrame, log_folder: str
) -> DataFrame:
    """Recompute the stored rows of the patients in ``affected_df`` from the cohort and return the change log.

    A new or corrected row can affect any result for its own patient, but never another patient's. Affected patients
    are therefore rebuilt from their full history, and only changed rows are written.

    The log is written to ``<log_folder>/to_version_<n>`` before the table is updated. An interrupted run
    leaves the old table readable, and a retry writes the same log again.
    """
    patients_df = materialize(affected_df.select("id").dropna().distinct())
    old_df = filter_to_patients(table.read(cohort.drugs), patients_df)
    new_df = restrict_to_patients(cohort, patients_df).table()
    changes_df = materialize(changed_rows(old_df, new_df, ROW_KEY))

    log_path = f"{log_folder}/to_version_{table.stored.version() + 1}"
    log_df = publish(
        changes_df.select(*ROW_KEY, "change_kind", "changed_columns"), log_path
    )
    table.upsert(upserted_rows(changes_df), ROW_KEY, remove=deleted_rows(changes_df))
    return log_df
