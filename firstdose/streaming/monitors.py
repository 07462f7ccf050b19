"""Live tables over a single stream. Aggregates are kept in Spark's state store; each micro-batch writes those it updated."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from firstdose.functions.names import clean_name
from firstdose.functions.reasons import (
    EFFECTIVENESS,
    OTHER_REASON,
    SAFETY,
    reason_category,
)
from firstdose.layout import MEASURES, VISIT_KEY
from firstdose.operators.recode import with_drug_category
from firstdose.operators.visits import (
    latest_value_aggregates,
    is_valid_visit,
    visit_calendars,
)
from firstdose.sources.workspace import broadcast_if_small, ship_package
from firstdose.streaming.live import LiveTable

_REASON_CATEGORY_BY_COUNT_COLUMN = {
    "n_effectiveness": EFFECTIVENESS,
    "n_safety": SAFETY,
    "n_other": OTHER_REASON,
    "n_unknown": 0,
}


def maintain_current_visits(live_table: LiveTable, visits: DataFrame) -> LiveTable:
    """Maintain a deduplicated table of visits with the latest recorded values for each.

    Rows missing a patient ID or date are written exactly once to the Parquet folder ``<folder>/quarantine``.
    """
    grouped_visits = visits.where(is_valid_visit()).groupBy(*VISIT_KEY)
    current_visits = grouped_visits.agg(
        count("*").alias("n_copies"),
        F.min("row_no").alias("first_row_no"),
        *latest_value_aggregates(("site_id", *MEASURES)),
    )
    live_table.maintain(
        current_visits, lambda batch: live_table.stored().upsert(batch, VISIT_KEY)
    )
    quarantine_writer = (
        visits.where(~is_valid_visit())
        .writeStream.format("parquet")
        .option("path", f"{live_table.folder}/quarantine")
    )
    live_table.start(quarantine_writer, "quarantine")
    return live_table


def sessionize_visits(calendars: DataFrame, max_gap_days: int) -> DataFrame:
    """Split each patient's visit calendar at gaps longer than ``max_gap_days``, returning one row per follow-up spell."""
    calendar = col("calendar")

    def find_boundaries(offset: int) -> Column:
        """Return the calendar indices whose neighbour at ``offset`` is missing or more than ``max_gap_days`` away."""

        def is_boundary(index: Column) -> Column:
            gap_days = F.abs(
                datediff(get(calendar, index + offset), get(calendar, index))
            )
            return gap_days.isNull() | (gap_days > max_gap_days)

        return F.filter(sequence(lit(0), size(calendar) - 1), is_boundary)

    def build_spell(start_index: Column, end_index: Column) -> Column:
        return struct(
            get(calendar, start_index).alias("first_visit"),
            get(calendar, end_index).alias("last_visit"),
            (end_index - start_index + 1).cast("bigint").alias("n_visit_days"),
        )

    return calendars.select(
        "id", inline(zip_with(find_boundaries(-1), find_boundaries(1), build_spell))
    )


def maintain_followup_spells(
    live_table: LiveTable, visits: DataFrame, max_gap_days: int = 365
) -> LiveTable:
    """Maintain each patient's follow-up spells. State holds the visit calendar, so a late visit can merge two spells."""
    spells = sessionize_visits(visit_calendars(visits), max_gap_days)
    return live_table.maintain(
        spells, lambda batch: live_table.stored().upsert(batch, ["id"])
    )


def with_lapsed_flag(
    stored_spells: DataFrame, as_of_date: date, max_gap_days: int = 365
) -> DataFrame:
    """Flag spells that can no longer be extended on ``as_of_date``. The flag is date-dependent, so it is not stored."""
    return stored_spells.withColumn(
        "lapsed", datediff(lit(as_of_date), "last_visit") > max_gap_days
    )


def _compute_stop_count_deltas(
    key: tuple, copies: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield count deltas for a state key, deduplicating stops by lowest ``row_no`` and retracting superseded records."""
    state_records = json.loads(state.get[0]) if state.exists else []
    counted_stops = {
        (patient_id, drug, day): (row_no, category)
        for patient_id, drug, day, row_no, category in state_records
    }
    deltas: Counter[tuple] = Counter()
    for pdf in copies:
        columns = (
            pdf[name].tolist() for name in ("id", "drug", "day", "row_no", "kind")
        )
        for patient_id, drug, day, row_no, category in zip(*columns, strict=True):
            previous = counted_stops.get((patient_id, drug, day))
            if previous is None or (row_no, category) < previous:
                counted_stops[patient_id, drug, day] = row_no, category
                deltas[drug, day, category] += 1
                if previous:
                    deltas[drug, day, previous[1]] -= 1
    if deltas:
        state.update(
            (
                json.dumps(
                    [stop_key + record for stop_key, record in counted_stops.items()]
                ),
            )
        )
        yield pd.DataFrame(
            [(*group_key, delta) for group_key, delta in deltas.items()],
            columns=["drug", "day", "kind", "change"],
        )


def maintain_monthly_stops(
    live_table: LiveTable, events: DataFrame, drug_classes: DataFrame
) -> LiveTable:
    """Maintain distinct stop counts by month, drug class and reason category.

    A late duplicate can change a stop's reason, so state tracks the reason currently counted for each stop. Each micro-batch
    looks up only its own stops and applies their deltas to the table, which has one row per month and class. The table
    records the last batch ID, so a replayed batch is not counted twice.

    Each state key costs one Python call. Setting the table's ``expected_rows`` lets many stops share a key.
    """
    ship_package(live_table.spark)
    class_lookup = broadcast_if_small(drug_classes)
    key = ["id", "drug", "day"]
    category = coalesce(
        reason_category(col("reason1")),
        lit(_REASON_CATEGORY_BY_COUNT_COLUMN["n_unknown"]),
    )
    derived_columns = {
        "drug": clean_name("drugkey"),
        "day": unix_date("drugdate"),
        "kind": category,
    }
    stop_events = (
        events.where("stp IS NOT NULL").withColumns(derived_columns).dropna(subset=key)
    )
    state_key = pmod(xxhash64(*key), lit(live_table.n_state_keys())).alias("key")
    grouped_stops = stop_events.select(
        state_key, col("id").cast("string"), "drug", "day", "row_no", "kind"
    ).groupBy("key")
    schemas = "drug string, day int, kind int, change bigint", "stops string"
    deltas = grouped_stops.applyInPandasWithState(
        _compute_stop_count_deltas, *schemas, "update", GroupStateTimeout.NoTimeout
    )

    def apply_deltas(batch: DataFrame, batch_id: int) -> None:
        delta = col("change")
        table = live_table.stored()
        if table.built_by() == {"batch": batch_id}:
            # A replayed batch must still be executed to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        count_columns = {"n_stops": delta} | {
            name: when(col("kind") == code, delta)
            for name, code in _REASON_CATEGORY_BY_COUNT_COLUMN.items()
        }
        month = trunc(date_from_unix_date("day"), "month").alias("month_start")
        partial_counts = (
            with_drug_category(batch, class_lookup, "drug")
            .withColumns(count_columns)
            .select(month, "drug_category", *count_columns)
        )
        partial_counts = (
            partial_counts.union(table.read()) if table.exists() else partial_counts
        ).fillna(0)
        totals = partial_counts.groupBy("month_start", "drug_category").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        table.replace(totals, built_by={"batch": batch_id})

    live_table.start(
        deltas.writeStream.outputMode("update").foreachBatch(apply_deltas), "table"
    )
    return live_table
