"""Tests that live tables are correct after every micro-batch, including with out-of-order data and after a failure."""

from __future__ import annotations

from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firstdose import REGISTRY_A, StoredTable, Tables, study
from firstdose.plans.sql import STUDY_DRUG_TABLE
from firstdose.sources import store
from firstdose.sources.schemas import SCHEMAS
from firstdose.streaming import cohorts, monitors, rebuild, sql
from firstdose.streaming.feeds import read_landing_stream, replay_as_stream
from firstdose.streaming.live import LiveTable
from tests import made_up
from tests.support import SimulatedJobFailure, assert_matches_sql, interrupted_commit

STREAMED_TABLES = ("visits_a", "exposures_a", "drug_events_b")

STREAMS = {
    "initiator table": (
        lambda live_table, inputs: cohorts.maintain_initiator_table(
            live_table,
            inputs["visits_a"],
            inputs["exposures_a"],
            study.STUDY_DRUG,
            REGISTRY_A.protocol,
        ),
        STUDY_DRUG_TABLE,
    ),
    "baseline anchors": (
        lambda live_table, inputs: cohorts.maintain_baseline_anchors(
            live_table, inputs["visits_a"], inputs["exposures_a"], REGISTRY_A.protocol
        ),
        sql.BASELINE_ANCHORS,
    ),
    "stop visits": (
        lambda live_table, inputs: cohorts.maintain_stop_visits(
            live_table, inputs["visits_a"], inputs["exposures_a"]
        ),
        sql.STOP_VISITS,
    ),
    "visits": (
        lambda live_table, inputs: monitors.maintain_current_visits(
            live_table, inputs["visits_a"]
        ),
        sql.CURRENT_VISITS,
    ),
    "spells": (
        lambda live_table, inputs: monitors.maintain_followup_spells(
            live_table, inputs["visits_a"]
        ),
        f"SELECT * EXCLUDE (lapsed) FROM ({sql.FOLLOWUP_SPELLS})",
    ),
    "monthly stops": (
        lambda live_table, inputs: monitors.maintain_monthly_stops(
            live_table, inputs["drug_events_b"], inputs["drug_classes"]
        ),
        sql.MONTHLY_STOPS,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_live_table_matches_sql_after_each_delivery_and_failure_recovery(
    spark, awkward, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    monkeypatch.setattr(rebuild, "MAX_HELD_ROWS", 14)
    monkeypatch.setattr(rebuild, "MAX_ROWS_AT_ONCE", 6)
    start_stream, expected_sql = STREAMS[name]
    source_rows = made_up.make_edge_case_rows(seed=2)
    n_deliveries = 3
    for table_name in STREAMED_TABLES:
        (tmp_path / table_name).mkdir()

    def process_available_files():
        inputs = {
            table_name: read_landing_stream(
                spark, str(tmp_path / table_name), SCHEMAS[table_name], 1
            )
            for table_name in STREAMED_TABLES
        }
        inputs["drug_classes"] = Tables(spark, awkward).read("drug_classes")
        return start_stream(
            LiveTable(
                spark,
                str(tmp_path / "live"),
                expected_rows=9 * len(delivered_rows["visits_a"]),
            ),
            inputs,
        ).wait()

    delivered_rows = source_rows | {table_name: [] for table_name in STREAMED_TABLES}
    for delivery in range(n_deliveries):
        for table_name in STREAMED_TABLES:
            new_rows = source_rows[table_name][delivery::n_deliveries]
            pq.write_table(
                made_up.make_arrow_table(table_name, new_rows),
                tmp_path / table_name / f"{delivery}.parquet",
            )
            delivered_rows[table_name] += new_rows
        if delivery == 1:
            with interrupted_commit("/live/table"), pytest.raises(
                StreamingQueryException
            ):
                process_available_files()
        (snapshot_dir := tmp_path / f"seen-{delivery}").mkdir()
        assert_matches_sql(
            process_available_files(),
            expected_sql,
            made_up.write_tables(snapshot_dir, delivered_rows),
        )

    stored_tables = (
        StoredTable(spark, str(commits_dir.parent))
        for commits_dir in tmp_path.glob("live/*/_commits")
    )
    assert max(len(table.folders()) for table in stored_tables) <= 2
    if name == "visits":
        quarantine = spark.read.parquet(str(tmp_path / "live" / "quarantine"))
        assert_matches_sql(
            quarantine,
            "FROM visits_a WHERE id IS NULL OR visitdate IS NULL",
            str(snapshot_dir),
        )


def test_replayed_table_is_processed_in_multiple_batches(spark, sample, tmp_path):
    visits = replay_as_stream(
        Tables(spark, sample).read("visits_a"),
        str(tmp_path / "landing"),
        study.DELIVERY_DATES,
    )
    live_table = monitors.maintain_followup_spells(
        LiveTable(spark, str(tmp_path / "live")), visits
    )
    live_table.wait()
    assert live_table.stored().version() == len(study.DELIVERY_DATES) + 1


def test_running_stream_processes_new_files(spark, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    visits = read_landing_stream(spark, str(landing_dir), SCHEMAS["visits_a"], 10)
    live_table = monitors.maintain_followup_spells(
        LiveTable(spark, str(tmp_path / "live"), every="100 milliseconds"), visits
    )
    try:
        assert not live_table.stored().exists()
        pq.write_table(
            made_up.make_arrow_table(
                "visits_a", [{"id": 1, "visitdate": study.CUT_DATE}]
            ),
            tmp_path / "draft",
        )
        (tmp_path / "draft").rename(landing_dir / "1.parquet")
        live_table.queries[0].processAllAvailable()
        assert live_table.stored().read().count() == 1
    finally:
        live_table.stop()


def get_last_batch_metrics(live_table: LiveTable) -> tuple[int, int]:
    """Return the number of state keys updated and the number of rows written by the last micro-batch."""
    batch_output = live_table.spark.read.parquet(live_table.stored().folders()[-1])
    return (
        live_table.queries[0].lastProgress.stateOperators[0].numRowsUpdated,
        batch_output.count(),
    )


def test_batch_cost_scales_with_updated_keys(spark, tmp_path):
    n_patients = 8_000
    visit_dates = [study.CUT_DATE.replace(month=month) for month in range(1, 7)]
    initiation_record = {
        "generic_key": "X",
        "init_generic": 1,
        "generic_start_date": visit_dates[0],
    }

    def write_landing_file(table_name: str, file_number: int, rows: list[dict]) -> None:
        (tmp_path / table_name).mkdir(exist_ok=True)
        pq.write_table(
            made_up.make_arrow_table(table_name, rows),
            tmp_path / table_name / f"{file_number}.parquet",
        )

    def process_available_files() -> LiveTable:
        inputs = (
            read_landing_stream(
                spark, str(tmp_path / table_name), SCHEMAS[table_name], 1
            )
            for table_name in STREAMED_TABLES[:2]
        )
        live_table = cohorts.maintain_initiator_table(
            LiveTable(spark, str(tmp_path / "live")), *inputs, "X", REGISTRY_A.protocol
        )
        live_table.queries[0].awaitTermination()
        return live_table

    write_landing_file(
        "exposures_a",
        0,
        [initiation_record | {"id": patient_id} for patient_id in range(n_patients)],
    )
    write_landing_file(
        "visits_a",
        0,
        [
            {"id": patient_id, "visitdate": visit_date}
            for patient_id in range(n_patients)
            for visit_date in visit_dates[:5]
        ],
    )
    with patch.object(
        StoredTable, "read", side_effect=AssertionError("a batch read a stored table")
    ):
        live_table = process_available_files()
        for updated_ids in (range(11), range(100, 200), range(1_000, 6_000)):
            write_landing_file(
                "visits_a",
                len(updated_ids),
                [
                    {"id": patient_id, "visitdate": visit_dates[5], "row_no": 0}
                    for patient_id in updated_ids
                ],
            )
            assert get_last_batch_metrics(process_available_files()) == (
                len(updated_ids),
                (len(visit_dates) + 1) * len(updated_ids),
            )
    assert live_table.stored().read().count() == 5 * n_patients + 5_111


def test_late_duplicates_across_months_update_only_matching_stops_exactly_once(
    spark, awkward, tmp_path
):
    (landing_dir := tmp_path / "landing").mkdir()
    stop_dates = [study.CUT_DATE - timedelta(offset) for offset in range(1_000)]
    stops = [
        {"id": 1, "drugkey": "tvx", "stp": 1, "drugdate": stop_date, "reason1": 1}
        for stop_date in stop_dates
    ]

    def process_available_files() -> LiveTable:
        events = read_landing_stream(
            spark, str(landing_dir), SCHEMAS["drug_events_b"], 1
        )
        live_table = LiveTable(spark, str(tmp_path / "live"))
        monitors.maintain_monthly_stops(
            live_table, events, Tables(spark, awkward).read("drug_classes")
        ).wait()
        return live_table

    def commit_then_fail(table: StoredTable, *args, **kwargs) -> None:
        original_replace(table, *args, **kwargs)
        raise SimulatedJobFailure

    pq.write_table(
        made_up.make_arrow_table("drug_events_b", stops), landing_dir / "0.parquet"
    )
    process_available_files()
    original_replace = StoredTable.replace
    late_rows = [stop | {"row_no": 0, "reason1": None} for stop in stops[::40]]
    pq.write_table(
        made_up.make_arrow_table("drug_events_b", late_rows), landing_dir / "1.parquet"
    )
    with patch.object(StoredTable, "replace", commit_then_fail), pytest.raises(
        StreamingQueryException
    ):
        process_available_files()
    live_table = process_available_files()
    assert get_last_batch_metrics(live_table) == (25, 34)
    assert live_table.stored().read().groupBy().sum(
        "n_stops", "n_safety", "n_unknown"
    ).first() == (1_000, 975, 25)


def test_stops_sharing_state_key_are_updated_individually(spark, awkward, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    stops = [
        {
            "id": patient_id,
            "drugkey": "tvx",
            "stp": 1,
            "drugdate": study.CUT_DATE,
            "reason1": 1,
        }
        for patient_id in range(1_000)
    ]
    late_rows = [stop | {"row_no": 0, "reason1": None} for stop in stops[::40]]
    late_rows += [stop | {"row_no": 5_000, "reason1": 10} for stop in stops[::20]]
    for file_number, rows in enumerate((stops, late_rows)):
        pq.write_table(
            made_up.make_arrow_table("drug_events_b", rows),
            landing_dir / f"{file_number}.parquet",
        )
        events = read_landing_stream(
            spark, str(landing_dir), SCHEMAS["drug_events_b"], 1
        )
        live_table = LiveTable(spark, str(tmp_path / "live"), expected_rows=len(stops))
        result = monitors.maintain_monthly_stops(
            live_table, events, Tables(spark, awkward).read("drug_classes")
        ).wait()
        assert get_last_batch_metrics(live_table) == (3, 1)
    assert result.select(
        "n_stops", "n_effectiveness", "n_safety", "n_unknown"
    ).collect() == [(1_000, 0, 975, 25)]
