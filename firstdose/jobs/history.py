"""Build each initiator's point-in-time state at every monthly cut, and the revisions caused by late-arriving rows.

All cuts are computed together. A patient's initiations can change only at a cut that adds drug records for that
patient, so each range of cuts between two such changes is processed as a separate synthetic patient. Visits are never
replicated: each calendar date carries the first cut that includes it, and an initiation is re-evaluated only at cuts
that add a relevant date. States are represented as cut ranges and exploded to one row per cut only on write.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from firstdose.functions.calendars import evaluate_once, first_date_on_or_after
from firstdose.functions.dates import entered_before
from firstdose.functions.names import is_one_of, quoted
from firstdose.jobs.backfill import monthly_cuts
from firstdose.jobs.monthly import build_metadata
from firstdose.operators.baseline import baseline_range
from firstdose.operators.joins import find_hot_keys, salted_join
from firstdose.operators.visits import is_valid_visit, patients_with_many_drugs
from firstdose.plans.cohort import Cohort, Step
from firstdose.plans.partitioning import build_partitioned_by_patient
from firstdose.plans.registries import Registry
from firstdose.protocol import Protocol
from firstdose.sources.files import HadoopFolder
from firstdose.sources.store import StoredTable, publish
from firstdose.sources.tables import Tables
from firstdose.sources.workspace import (
    materialize,
    run_concurrently,
    create_small_dataframe,
)

TRACKED_COLUMNS = (
    "init_date",
    "base_visit",
    "base_prev_generic",
    "first_stop_date",
    "stop_reason_1",
    "switchname",
    "switch_start_date",
)
STATES_PER_TASK = 2_000_000

_STEPS = Step.PRIOR | Step.SWITCH

# Columns linking to an earlier and a later cut at which the initiator's state is known to be identical, or null.
_SAME_BEFORE = "same_before"
_SAME_AFTER = "same_after"


class CutStates:
    """A stored table of initiators and their ``TRACKED_COLUMNS`` at each cut, partitioned by ``cut_date``.

    Each cut has a placeholder row with a null patient ID, so its partition exists even if it has no initiators.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.stored = StoredTable(spark, path)

    def cuts(self) -> list[date]:
        """Return the completed cuts in ascending order, parsed from the partition folder names."""
        folders = self.stored.folders() if self.stored.exists() else []
        names = {
            name.partition("=")
            for folder in folders
            for name in HadoopFolder(self.stored.spark, folder).names()
        }
        return sorted(
            date.fromisoformat(value)
            for column, _, value in names
            if column == "cut_date"
        )

    def read(self, cuts: Iterable[date] | None = None) -> DataFrame:
        """Read the given cuts (all by default) in a single partition-pruned scan.

        Joining the result to a small, filtered table on ``cut_date`` also triggers dynamic partition pruning.
        """
        return self._linked(cuts).drop(_SAME_BEFORE, _SAME_AFTER)

    def run_ends(self, cuts: Sequence[date]) -> DataFrame:
        """Read the given ascending cuts, excluding rows known to be identical at both adjacent cuts.

        ``unchanged`` flags rows known to be identical at the previous cut.
        """
        df = self._linked(cuts)
        cut_dates = lit(list(cuts))
        if _SAME_BEFORE not in df.columns:
            return df
        cut_index = array_position(cut_dates, col("cut_date")).cast("int") - 1
        same_as_prev, same_as_next = (
            (col(link_column) == get(cut_dates, cut_index + offset)).eqNullSafe(True)
            for link_column, offset in ((_SAME_BEFORE, -1), (_SAME_AFTER, 1))
        )
        return (
            df.where(~(same_as_prev & same_as_next))
            .withColumn("unchanged", same_as_prev)
            .drop(_SAME_BEFORE, _SAME_AFTER)
        )

    def add(self, cohort: Cohort, cuts: Iterable[date]) -> None:
        """Compute any missing cuts and write them in one commit. Overwrite the table if the protocol or drugs differ."""
        metadata = build_metadata(cohort.protocol, cohort.drugs)
        completed_cuts = self.cuts() if self.stored.built_by() == metadata else []
        missing_cuts = sorted(set(cuts).difference(completed_cuts))
        if not missing_cuts:
            return
        placeholders_df = create_small_dataframe(
            self.stored.spark, zip(missing_cuts), "cut_date date"
        )
        states_df = build_initiator_states(cohort, missing_cuts).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        if completed_cuts:
            self.stored.append(states_df.select(*self.stored.read().columns))
        else:
            self.stored.replace(states_df, partition_by=["cut_date"], built_by=metadata)

    def _linked(self, cuts: Iterable[date] | None) -> DataFrame:
        states_df = self.stored.read().where("id IS NOT NULL")
        return (
            states_df
            if cuts is None
            else states_df.where(col("cut_date").isin(list(cuts)))
        )


def build_initiator_states(cohort: Cohort, cuts: Sequence[date]) -> DataFrame:
    """Return the initiators and their ``TRACKED_COLUMNS`` per ``cut_date``, using only rows entered before that cut.

    ``cuts`` must be ascending. Each row also links to the adjacent cuts at which it is known to be identical.
    Each task produces about ``STATES_PER_TASK`` rows.
    """
    intervals_df = materialize(_build_state_intervals(cohort, cuts))
    first = col("first")
    end = col("end")
    cut_index = col("number")
    cut_dates = lit(list(cuts))
    (n_states,) = intervals_df.agg(F.sum(end - first)).first()
    repartitioned_df = intervals_df.repartition(
        ceil((n_states or 1) / STATES_PER_TASK), "id", "druggrp"
    )
    return repartitioned_df.withColumn(
        "number", explode(sequence(first, end - 1))
    ).select(
        "id",
        "druggrp",
        *TRACKED_COLUMNS,
        when(cut_index > first, get(cut_dates, cut_index - 1)).alias(_SAME_BEFORE),
        when(cut_index < end - 1, get(cut_dates, cut_index + 1)).alias(_SAME_AFTER),
        get(cut_dates, cut_index).alias("cut_date"),
    )


def _with_first_cut_index(df: DataFrame, cuts: Sequence[date]) -> DataFrame:
    """Keep rows entered before the last cut and add ``_since``, the index of the first cut that includes each row."""
    first_cut_index = when(entered_before(cuts[0]), 0)
    for index, cut in enumerate(cuts[1:], 1):
        first_cut_index = first_cut_index.when(entered_before(cut), index)
    return df.where(entered_before(cuts[-1])).withColumn("_since", first_cut_index)


def _split_cut_ranges(starts: Column, end: Column) -> Column:
    """Split the cuts before ``end`` into half-open ``[first, end)`` ranges at the ascending ``starts``."""

    def build_range(start: Column, index: Column) -> Column:
        return struct(
            start.alias("first"), coalesce(get(starts, index + 1), end).alias("end")
        )

    return transform(starts, build_range)


def _build_initiation_versions(cohort: Cohort, cuts: Sequence[date]) -> DataFrame:
    """Return each version of the cohort's ``initiations``, valid for the cut index range ``[first, end)``."""
    layout = cohort.layout
    records_df = layout.numbered(cohort.exposures)
    records_df = _with_first_cut_index(
        records_df.withColumn("_patient", layout.column(records_df, "id")), cuts
    )
    roles = (
        "init_generic",
        "generic_key",
        "generic_stop_date",
        "drug_category",
        "row_no",
    )
    init_flag, drug, stop_date, category, row_no = (
        layout.column(records_df, role) for role in roles
    )
    is_init, is_stop = (
        cond & is_one_of(drug, cohort.drugs)
        for cond in (init_flag == 1, stop_date.isNotNull())
    )
    records_df = records_df.where(
        is_init | is_stop | category.isin(*cohort.protocol.categories)
    )

    changes_df = records_df.groupBy("_patient").agg(
        sort_array(collect_set("_since")).alias("cuts"),
        F.min(when(is_init, col("_since"))).alias("begins"),
    )
    active_ranges = F.filter(
        _split_cut_ranges(col("cuts"), lit(len(cuts))),
        lambda r: r["first"] >= col("begins"),
    )
    ranges_df = changes_df.dropna().select(
        "_patient", evaluate_once(active_ranges).alias("_stretches")
    )
    record_ranges = F.filter("_stretches", lambda r: r["first"] >= col("_since"))
    joined_df = salted_join(
        records_df, ranges_df, "_patient", find_hot_keys(records_df, "_patient"), row_no
    )
    synthetic_id = struct(
        col("_patient").alias("patient"), "_stretch.first", "_stretch.end"
    )
    exploded_df = joined_df.withColumn("_stretch", explode(record_ranges)).withColumn(
        layout.id, synthetic_id
    )
    exposures_df = materialize(
        exploded_df.select(
            *(quoted(name) for name in exploded_df.columns if name in layout.names())
        )
    )
    initiations_df = build_partitioned_by_patient(
        replace(cohort, exposures=exposures_df),
        lambda part: part.initiations(_STEPS),
        ["exposures"],
    )

    stop = col("stop").dropFields("row_no")
    switch = struct("switch.generic_key", "switch.switch_date")
    state = struct(
        "init_date", "base_prev_generic", stop.alias("stop"), switch.alias("switch")
    )
    versions_df = initiations_df.select(
        col("id.patient").alias("id"), "druggrp", "id.first", state.alias("told")
    )
    window = Window.partitionBy("id", "druggrp").orderBy("first")
    changed_df = versions_df.withColumn("before", lag("told").over(window)).where(
        "NOT before <=> told"
    )
    # Records are append-only, so each version of an initiation stays valid until the next one.
    end = lead("first", 1, len(cuts)).over(window)
    return changed_df.select("id", "druggrp", "first", end.alias("end"), "told.*")


def _build_state_intervals(cohort: Cohort, cuts: Sequence[date]) -> DataFrame:
    """Return initiators' ``TRACKED_COLUMNS`` per cut index range ``[first, end)``. Adjacent ranges may share values."""
    visits_df = cohort.layout.select(
        cohort.visits, "id", "visitdate", carry=["entered_at"]
    ).where(is_valid_visit())
    # As with a calendar, the array size is bounded (distinct dates x cuts) regardless of a patient's row count.
    entries = sort_array(collect_set(struct("visitdate", "_since")))
    calendars_df = (
        _with_first_cut_index(visits_df, cuts)
        .groupBy("id")
        .agg(entries.alias("entries"))
    )
    hot_keys = patients_with_many_drugs(cohort.drug_records(), "druggrp")
    joined_df = salted_join(
        _build_initiation_versions(cohort, cuts),
        calendars_df,
        "id",
        hot_keys,
        col("druggrp"),
    )

    first, end = col("first"), col("end")
    calendar = F.filter("entries", lambda entry: entry["_since"] <= first)["visitdate"]
    events = {
        "_stop_seen": col("stop.generic_stop_date"),
        "_switch_seen": col("switch.switch_date"),
    }
    baseline_start, baseline_end = baseline_range(
        col("init_date"), cohort.protocol.cutoff_days
    )
    event_visits = {
        name: first_date_on_or_after(calendar, event) for name, event in events.items()
    }
    bounded_df = joined_df.withColumns(
        event_visits | {"_opens": baseline_start, "_closes": baseline_end}
    )

    def is_relevant_visit(entry: Column) -> Column:
        """Check if a visit could be the baseline, or observe an event no later than the visits known at ``first``."""
        visit_date = entry["visitdate"]
        observes_stop, observes_switch = (
            visit_date.between(event, coalesce(name, visit_date))
            for name, event in events.items()
        )
        return (entry["_since"] < end) & (
            visit_date.between(col("_opens"), col("_closes"))
            | observes_stop
            | observes_switch
        )

    filtered_df = bounded_df.withColumn(
        "entries", evaluate_once(F.filter("entries", is_relevant_visit))
    )
    starts = sort_array(
        array_distinct(
            transform("entries._since", lambda since: greatest(since, first))
        )
    )
    columns = (
        "id",
        "druggrp",
        "init_date",
        "base_prev_generic",
        "stop",
        "switch",
        "entries",
    )
    ranges_df = filtered_df.withColumn("starts", starts).select(
        *columns, inline(_split_cut_ranges(col("starts"), end))
    )
    states_df = cohort.revealed(ranges_df.withColumn("calendar", calendar), _STEPS)
    return states_df.select("id", "druggrp", *TRACKED_COLUMNS, "first", "end")


def build_revisions(states_df: DataFrame, cuts: Sequence[date]) -> DataFrame:
    """Build an SCD Type 2 history: one row per initiator and run of consecutive cuts with equal ``TRACKED_COLUMNS``.

    ``valid_from`` is the version's first cut, and ``valid_to`` is the first cut after it, or null. ``version_no``
    starts at 1 for each initiator. An initiator that disappears and reappears gets a new version even if unchanged.

    ``states_df`` can hold either the full states or just the output of ``CutStates.run_ends``.
    """
    cut_dates = lit(list(cuts))
    state = struct(*TRACKED_COLUMNS)
    window = Window.partitionBy("id", "druggrp").orderBy("number")
    numbered_df = states_df.withColumn(
        "number", array_position(cut_dates, col("cut_date")).cast("int")
    )
    is_unchanged = (lag("number").over(window) == col("number") - 1) & lag(state).over(
        window
    ).eqNullSafe(state)
    if "unchanged" in states_df.columns:
        is_unchanged |= col("unchanged")
    flagged_df = numbered_df.withColumn("begins", when(is_unchanged, 0).otherwise(1))
    versions_df = flagged_df.withColumn(
        "version_no", F.sum("begins").over(window).cast("int")
    )
    grouped = versions_df.groupBy("id", "druggrp", "version_no", *TRACKED_COLUMNS)
    history_df = grouped.agg(
        F.min("cut_date").alias("valid_from"),
        get(cut_dates, F.max("number")).alias("valid_to"),
    )
    return history_df.select(
        "id", "druggrp", "version_no", "valid_from", "valid_to", *TRACKED_COLUMNS
    )


def history_folder(root: str, registry: Registry) -> str:
    """Return the folder containing a registry's ``states`` table and the tables derived from it."""
    return f"{root}/{registry.name}/history"


def run_history(
    live_tables: Tables,
    root: str,
    registry: Registry,
    first: date,
    last: date,
    *,
    protocol: Protocol | None = None,
) -> DataFrame:
    """Write the states of any missing cuts from ``first`` to ``last``, then write and return the revision history.

    Both tables are stored in ``<root>/<registry>/history``. Monthly runs are incremental and compute only the new cut.
    """
    folder = history_folder(root, registry)
    cuts = [cut.cut_date for cut in monthly_cuts(root, registry, first, last)]
    states = CutStates(live_tables.spark, f"{folder}/states")
    states.add(registry.cohort(live_tables, protocol=protocol), cuts)
    return publish(build_revisions(states.run_ends(cuts), cuts), f"{folder}/revisions")
