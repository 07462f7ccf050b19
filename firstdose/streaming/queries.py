"""Queries that populate live tables by replaying a folder of registry tables in several micro-batches.

Each call uses a new folder under ``spark.checkpoint.dir`` and returns the table after the final micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firstdose import study
from firstdose.layout import VISIT_KEY
from firstdose.plans.registries import REGISTRY_A
from firstdose.sources.tables import Tables
from firstdose.sources.workspace import new_work_folder, run_concurrently
from firstdose.streaming import cohorts, monitors
from firstdose.streaming.feeds import replay_as_stream
from firstdose.streaming.live import LiveTable


def _create_live_table(spark: SparkSession) -> LiveTable:
    return LiveTable(spark, new_work_folder(spark, "live"))


def _replay_table(table: DataFrame) -> DataFrame:
    return replay_as_stream(
        table, new_work_folder(table.sparkSession, "landing"), study.DELIVERY_DATES
    )


def _create_cohort_streams(
    spark: SparkSession, folder: str, *visit_columns: str
) -> tuple[LiveTable, DataFrame, DataFrame]:
    """Return a new live table sized for registry A, along with the registry's visit and exposure streams."""
    tables = Tables(spark, folder)
    inputs = tables.read("visits_a").select(*visit_columns, "entered_at"), tables.read(
        "exposures_a"
    )
    live_table = LiveTable(
        spark,
        new_work_folder(spark, "live"),
        expected_rows=sum(table.count() for table in inputs),
    )
    return live_table, *run_concurrently(
        spark, (partial(_replay_table, table) for table in inputs)
    )


def stream_initiator_table(spark: SparkSession, folder: str) -> DataFrame:
    """The study drug's full initiator table, kept current as visits and exposures arrive."""
    table_and_streams = _create_cohort_streams(spark, folder, "row_no", *VISIT_KEY)
    return cohorts.maintain_initiator_table(
        *table_and_streams, study.STUDY_DRUG, REGISTRY_A.protocol
    ).wait()


def stream_baseline_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drug's initiators and their baseline visits, updated as new records arrive."""
    return cohorts.maintain_baseline_anchors(
        *_create_cohort_streams(spark, folder, "id", "visitdate"), REGISTRY_A.protocol
    ).wait()


def stream_stop_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each first stop with the first visit on or after it, including stops with no such visit yet."""
    return cohorts.maintain_stop_visits(
        *_create_cohort_streams(spark, folder, "id", "visitdate")
    ).wait()


def stream_visit_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per visit with its latest values, quarantining invalid rows."""
    return monitors.maintain_current_visits(
        _create_live_table(spark), _replay_table(Tables(spark, folder).read("visits_a"))
    ).wait()


def stream_followup_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's continuous follow-up spells, flagging those that had lapsed by the cut date."""
    visits = _replay_table(
        Tables(spark, folder).read("visits_a").select("id", "visitdate", "entered_at")
    )
    return monitors.with_lapsed_flag(
        monitors.maintain_followup_spells(_create_live_table(spark), visits).wait(),
        study.CUT_DATE,
    )


def stream_monthly_stop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count registry B's stops by month, drug class and reason category, for early detection of safety signals."""
    tables = Tables(spark, folder)
    events = tables.read("drug_events_b")
    live_table = LiveTable(
        spark, new_work_folder(spark, "live"), expected_rows=events.count()
    )
    return monitors.maintain_monthly_stops(
        live_table, _replay_table(events), tables.read("drug_classes")
    ).wait()
