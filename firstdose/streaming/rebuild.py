"""Incrementally maintain the output of a batch function by recomputing only the affected patients."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from firstdose.operators.joins import filter_to_patients
from firstdose.sources.store import StoredTable
from firstdose.sources.workspace import materialize, ship_package
from firstdose.streaming.live import LiveTable

MAX_HELD_ROWS = 5_000
MAX_ROWS_AT_ONCE = 500

_N_SALT_BUCKETS = 256
_N_FOLDERS = 256


@dataclass(frozen=True)
class PatientRebuild:
    """Maintain ``build(*streams)`` as a live table. Each patient's output must depend only on that patient's rows.

    Each patient's rows are kept in Spark's state store. A micro-batch looks up only the affected patients,
    recomputes their output, and upserts it without reading the existing output rows.

    State is capped at ``MAX_HELD_ROWS`` per patient. A patient above the cap is marked *heavy* and spilled to a
    history table shared by all tasks. The same applies when a task receives more than ``MAX_ROWS_AT_ONCE`` rows for
    a patient at once; those rows are also salted across many keys to avoid skew. A retried micro-batch appends
    duplicates to the history table, so ``build`` must tolerate duplicate rows.

    Attributes:
        needs: predicate that at least one of a patient's records must match for the patient to have any output.
            Used to skip unnecessary recomputation.
        once_per: optional deduplication key. If set, ``build`` needs only the minimum row per key, ordered by the
            remaining columns. Only that row is stored, which limits history growth for catch-all patient IDs.
    """

    streams: Sequence[DataFrame]
    build: Callable[..., DataFrame]
    needs: Column
    once_per: Sequence[str] = ()

    def start(self, live: LiveTable) -> LiveTable:
        """Start maintaining the table. The streams are unioned into one query so the table has a single writer."""
        ship_package(live.spark)
        tagged_streams = (
            stream.withColumn("source", lit(index))
            for index, stream in enumerate(self.streams)
        )
        input_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
        ).where("id IS NOT NULL")
        serialized_df = input_df.select(
            xxhash64("id").alias("patient"),
            pmod(xxhash64("id"), lit(live.n_state_keys())).alias("key"),
            (pmod(xxhash64("*"), lit(_N_SALT_BUCKETS)) + 1).alias("slice"),
            to_json(struct("*")).alias("row"),
            coalesce(self.needs, lit(False)).alias("needed"),
            lit(False).alias("heavy"),
        )
        salted_groups = serialized_df.mapInPandas(
            partial(_salt_heavy_patients, MAX_ROWS_AT_ONCE), serialized_df.schema
        ).groupBy("key", "slice")
        schemas = "rows array<string>, heavy boolean", "histories string"
        update_state = partial(_update_patient_state, MAX_HELD_ROWS)
        state_output_df = salted_groups.applyInPandasWithState(
            update_state, *schemas, "update", GroupStateTimeout.NoTimeout
        )
        exploded_df = state_output_df.select(explode("rows").alias("row"), "heavy")
        parsed_df = exploded_df.select(
            inline(array(from_json("row", input_df.schema))), "heavy"
        )
        return live.maintain(parsed_df, partial(self._apply, live))

    def _apply(self, live: LiveTable, batch: DataFrame) -> None:
        materialized_df = materialize(batch)
        history_df = materialized_df.where("NOT heavy").drop("heavy")
        partition_ids = [
            partition_id
            for (partition_id,) in materialized_df.where("heavy")
            .select(_folder())
            .distinct()
            .collect()
        ]
        if partition_ids:
            history_df = history_df.unionByName(
                self._heavy_history(
                    live.stored("history"),
                    materialized_df.where("heavy"),
                    partition_ids,
                )
            )
        rebuilt_df = self.build(
            *(
                history_df.where(f"source = {index}").select(*stream.columns)
                for index, stream in enumerate(self.streams)
            )
        )
        live.stored().upsert(
            rebuilt_df, ["id"], remove=materialized_df.select("id").distinct()
        )

    def _heavy_history(
        self,
        history_table: StoredTable,
        incoming_df: DataFrame,
        partition_ids: Sequence[int],
    ) -> DataFrame:
        """Append new rows for heavy patients and return their full history, reading only ``partition_ids``."""
        new_rows_df = self._condensed(incoming_df.drop("heavy")).withColumn(
            "folder", _folder()
        )
        if history_table.exists():
            history_table.append(new_rows_df)
        else:
            history_table.replace(new_rows_df, partition_by=["folder"])
        pruned_df = (
            history_table.read().where(col("folder").isin(partition_ids)).drop("folder")
        )
        return materialize(
            filter_to_patients(pruned_df, incoming_df.select("id").distinct())
        )

    def _condensed(self, batch: DataFrame) -> DataFrame:
        if not self.once_per:
            return batch
        key_columns = ["source", *self.once_per]
        value_struct = struct(
            *(name for name in batch.columns if name not in key_columns)
        )
        return (
            batch.groupBy(*key_columns)
            .agg(F.min(value_struct).alias("smallest"))
            .select(*key_columns, "smallest.*")
        )


def _folder() -> Column:
    return pmod(F.hash("id"), lit(_N_FOLDERS))


def _salt_heavy_patients(
    max_rows: int, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Salt heavy patients' rows. State is kept in slice 0, so one row still goes there to mark the patient heavy."""
    for frame in frames:
        patient_groups = frame.groupby("patient")["slice"]
        is_heavy = patient_groups.transform("size") > max_rows
        yield frame.assign(
            slice=frame["slice"].where(is_heavy & (patient_groups.cumcount() > 0), 0),
            heavy=is_heavy,
        )


@dataclass
class _PatientState:
    rows: set[str] = field(default_factory=set)
    needed: bool = False
    heavy: bool = False


def _update_patient_state(
    max_rows: int, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update state and emit all rows for each affected patient that can produce output.

    For heavy patients, emit only the rows not yet spilled to the history table.
    """
    stored_states = json.loads(state.get[0]) if state.exists else []
    patient_states = defaultdict(
        _PatientState,
        {
            patient: _PatientState(set(rows), *flags)
            for patient, rows, *flags in stored_states
        },
    )
    updated_states: dict[int, _PatientState] = {}
    for frame in frames:
        spilled_rows = []
        columns = (
            frame[name].tolist() for name in ("patient", "row", "needed", "heavy")
        )
        for patient, row, is_needed, is_heavy in zip(*columns, strict=True):
            patient_state = updated_states[patient] = patient_states[patient]
            patient_state.rows.add(row)
            patient_state.needed |= is_needed
            patient_state.heavy |= is_heavy or len(patient_state.rows) > max_rows
            if patient_state.heavy:
                spilled_rows += patient_state.rows
                patient_state.rows = set()
        if spilled_rows:
            yield pd.DataFrame({"rows": [spilled_rows], "heavy": [True]})
    if key[1] == 0:
        state.update(
            (
                json.dumps(
                    [
                        (patient, list(entry.rows), entry.needed, entry.heavy)
                        for patient, entry in patient_states.items()
                    ]
                ),
            )
        )
    if rows := [
        row
        for patient_state in updated_states.values()
        if patient_state.needed
        for row in patient_state.rows
    ]:
        yield pd.DataFrame({"rows": [rows], "heavy": [False]})
