"""Live cohort tables, maintained by rerunning the batch logic for the patients affected by each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from firstdose.functions.calendars import first_date_on_or_after
from firstdose.functions.names import Drugs, is_one_of
from firstdose.layout import VISIT_KEY
from firstdose.operators.baseline import is_initiation
from firstdose.operators.joins import salted_join
from firstdose.operators.stops import STOP_ROLES, first_stop
from firstdose.operators.visits import (
    is_valid_visit,
    patients_with_many_drugs,
    visit_calendars,
)
from firstdose.plans.cohort import Cohort, Step
from firstdose.protocol import Protocol
from firstdose.sources.schemas import EXPOSURE_DATA_COLUMNS
from firstdose.streaming.live import LiveTable
from firstdose.streaming.rebuild import PatientRebuild

# Visits have no drug and drug records have no visit date, so this key identifies each visit date and each drug per patient.
_VISIT_AND_DRUG_KEY_COLUMNS = ("id", "visitdate", "generic_key")


def _select_visit_dates(visits: DataFrame) -> DataFrame:
    return visits.where(is_valid_visit()).select("id", "visitdate")


def maintain_initiator_table(
    live_table: LiveTable,
    visits: DataFrame,
    exposures: DataFrame,
    drugs: Drugs,
    protocol: Protocol,
) -> LiveTable:
    """Maintain the full initiator table. Records of other drugs matter only if their class is eligible."""

    def build_initiator_table(
        visit_history: DataFrame, exposure_history: DataFrame
    ) -> DataFrame:
        return Cohort(
            visit_history, exposure_history, drugs, protocol, narrowed=True
        ).table()

    is_target = is_one_of(col("generic_key"), drugs)
    is_relevant = is_target | col("drug_category").isin(*protocol.categories)
    streams = [
        visits.where(is_valid_visit()).select("row_no", *VISIT_KEY),
        exposures.where(is_relevant).select("row_no", *EXPOSURE_DATA_COLUMNS),
    ]
    return PatientRebuild(
        streams, build_initiator_table, needs=is_target & is_initiation()
    ).start(live_table)


def maintain_baseline_anchors(
    live_table: LiveTable, visits: DataFrame, exposures: DataFrame, protocol: Protocol
) -> LiveTable:
    """Maintain a table of each drug's initiators and their baseline visits."""

    def build_baseline_anchors(
        visit_history: DataFrame, initiation_history: DataFrame
    ) -> DataFrame:
        initiators = Cohort(
            visit_history, initiation_history, protocol=protocol
        ).initiators(Step.BASELINE)
        return initiators.select("id", "druggrp", "init_date", "base_visit")

    initiations = (
        exposures.where(is_initiation())
        .select("id", "generic_key", "generic_start_date", "init_generic")
        .dropna()
    )
    return PatientRebuild(
        [_select_visit_dates(visits), initiations],
        build_baseline_anchors,
        needs=is_initiation(),
        once_per=_VISIT_AND_DRUG_KEY_COLUMNS,
    ).start(live_table)


def stops_with_visits(visits: DataFrame, exposures: DataFrame) -> DataFrame:
    """Return the first stop per patient and drug. ``stop_visit`` is the first visit on or after it, or null if none exists."""
    stopped_exposures = exposures.dropna(
        subset=["id", "generic_key", "generic_stop_date"]
    )
    first_stops = stopped_exposures.groupBy("id", "generic_key").agg(
        first_stop().alias("stop")
    )
    skewed_patients = patients_with_many_drugs(stopped_exposures, "generic_key")
    return salted_join(
        first_stops,
        visit_calendars(visits),
        "id",
        skewed_patients,
        col("generic_key"),
        "left",
    ).select(
        "id",
        "generic_key",
        col("stop.generic_stop_date").alias("first_stop_date"),
        col("stop.reason_1").alias("stop_reason_1"),
        col("stop.reason_1_category").alias("stop_reason_1_category"),
        first_date_on_or_after(col("calendar"), col("stop.generic_stop_date")).alias(
            "stop_visit"
        ),
    )


def maintain_stop_visits(
    live_table: LiveTable, visits: DataFrame, exposures: DataFrame
) -> LiveTable:
    """Maintain the output of ``stops_with_visits`` as a live table."""
    is_stop = isnotnull("generic_stop_date")
    stops = exposures.where(is_stop).select("id", "generic_key", *STOP_ROLES)
    return PatientRebuild(
        [_select_visit_dates(visits), stops],
        stops_with_visits,
        needs=is_stop,
        once_per=_VISIT_AND_DRUG_KEY_COLUMNS,
    ).start(live_table)
