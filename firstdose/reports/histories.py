"""Patient treatment histories: restarts, switch chains, drug sequences and episodes.

Records are first aggregated to at most one row per patient, drug and day, so each per-patient sort is
bounded by the number of distinct dates and drugs, not by the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    element_at,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from firstdose.functions.names import clean_name
from firstdose.operators.baseline import choose_baseline, is_initiation
from firstdose.operators.courses import drug_courses, first_starts
from firstdose.operators.switches import keep_first_two_drugs_per_day
from firstdose.operators.timeline import Timeline
from firstdose.operators.visits import visit_days
from firstdose.plans.cohort import Cohort


def get_all_initiations(cohort: Cohort) -> DataFrame:
    """Return every flagged initiation with its sequence number, baseline, stop date and days since the prior stop."""
    start = col("generic_start_date")
    stop = col("generic_stop_date")
    initiations = (
        cohort.drug_records("generic_stop_date")
        .where(start.isNotNull())
        .groupBy("id", "druggrp", start.alias("init_date"))
        .agg(
            bool_or(is_initiation()).alias("flagged"),
            F.min(when(stop >= start, stop)).alias("stop_date"),
        )
        .where("flagged")
    )
    init_dates = (
        cohort.drug_records()
        .where(is_initiation() & start.isNotNull())
        .select("id", start.alias("init_date"))
    )
    timeline = Timeline.of(
        init_dates.distinct(),
        "init_date",
        visit_days(cohort.visit_records()),
        "visitdate",
    )
    prev_visit, next_visit = (
        timeline.nearest(side)["visitdate"]
        for side in (timeline.earlier, timeline.onward)
    )
    nearest_visits = timeline.with_columns(
        before=prev_visit, onward=next_visit
    ).probes()
    base_visit = choose_baseline(
        col("init_date"), col("before"), col("onward"), cohort.protocol.cutoff_days
    )
    window = Window.partitionBy("id", "druggrp").orderBy("init_date")
    return initiations.join(nearest_visits, ["id", "init_date"]).select(
        "id",
        "druggrp",
        row_number().over(window).alias("initiation_no"),
        "init_date",
        base_visit.alias("base_visit"),
        "stop_date",
        datediff("init_date", lag("stop_date").over(window)).alias("days_off"),
    )


def build_switch_chains(exposures: DataFrame, categories: Sequence[int]) -> DataFrame:
    """Build each patient's switch chain from the first eligible course, linking each stop to the next different drug.

    Only the first two drugs per day can be part of a chain, so a patient's candidates fit in an array with at
    most two entries per date. A single pass over that array finds a chain of any length.
    """
    candidates = keep_first_two_drugs_per_day(
        drug_courses(exposures, categories), "start_date"
    )
    sorted_courses = sort_array(collect_list(struct("start_date", "drug", "stop_date")))

    def append_if_switch(chain: Column, course: Column) -> Column:
        prev = element_at(chain, -1)
        start = course["start_date"]
        is_switch = (
            (start >= prev["stop_date"])
            & (start > prev["start_date"])
            & (course["drug"] != prev["drug"])
        )
        return when(is_switch, array_append(chain, course)).otherwise(chain)

    courses = col("courses")
    chain = aggregate(courses, array(get(courses, 0)), append_if_switch)
    patient_courses = candidates.groupBy("id").agg(sorted_courses.alias("courses"))
    steps = patient_courses.select("id", posexplode(chain).alias("place", "step"))
    return steps.select(
        "id",
        (col("place") + 1).alias("step_no"),
        "step.drug",
        "step.start_date",
        "step.stop_date",
    )


def get_top_drug_sequences(
    exposures: DataFrame, categories: Sequence[int], top_n: int = 50
) -> DataFrame:
    """Return the most common sequences of two or more eligible drugs, with their share of multi-drug patients."""
    sorted_drugs = sort_array(collect_list(struct("first_start", "drug")))["drug"]
    sequences = (
        first_starts(exposures, categories)
        .groupBy("id")
        .agg(sorted_drugs.alias("drugs"))
        .where(size("drugs") > 1)
        .groupBy(array_join("drugs", " > ").alias("drug_sequence"))
        .agg(count("*").alias("n_patients"))
    )
    total_patients = sequences.agg(F.sum("n_patients")).scalar()
    ranked = sort_array(
        collect_list(struct(-col("n_patients"), "drug_sequence", "n_patients"))
    )
    top_sequences = (
        sequences.orderBy(desc("n_patients"), "drug_sequence")
        .limit(top_n)
        .select(posexplode(ranked))
    )
    return top_sequences.select(
        (col("pos") + 1).alias("place"),
        "col.drug_sequence",
        "col.n_patients",
        (col("col.n_patients") / total_patients).alias("patient_share"),
    )


def build_treatment_episodes(exposures: DataFrame, max_gap_days: int = 60) -> DataFrame:
    """Merge a drug's courses at most ``max_gap_days`` apart. An open-ended course merges with all later ones."""
    window = Window.partitionBy("id", "drug").orderBy("start_date")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    any_open = bool_or(isnull("stop_date"))
    latest_stop = F.max("stop_date")
    is_after_gap = ~any_open.over(preceding) & (
        datediff("start_date", latest_stop.over(preceding)) > max_gap_days
    )
    return (
        drug_courses(exposures)
        .withColumn("after_gap", is_after_gap)
        .withColumn("episode_no", (count_if("after_gap").over(window) + 1).cast("int"))
        .groupBy("id", "drug", "episode_no")
        .agg(
            F.min("start_date").alias("start_date"),
            when(~any_open, latest_stop).alias("stop_date"),
            count("*").alias("n_courses"),
        )
    )


def build_episodes_from_events(events: DataFrame) -> DataFrame:
    """Pair separate start and stop events into treatment episodes.

    A start opens an episode unless one is already open, and a stop closes it. A day with both events has no effect
    during an episode, and otherwise forms a single-day episode. A drug is therefore active exactly when the latest
    day with only one event type was a start, so there is no need to iterate over the events.
    """
    valid_events = events.withColumn("drug", clean_name("drugkey")).where(
        "id IS NOT NULL AND drugdate IS NOT NULL AND drug != '' AND (st IS NOT NULL OR stp IS NOT NULL)"
    )
    daily_events = valid_events.groupBy("id", "drug", "drugdate").agg(
        bool_or(isnotnull("st")).alias("starts"),
        bool_or(isnotnull("stp")).alias("stops"),
        min_by("reason1", when(isnotnull("stp"), col("row_no"))).alias("stop_reason"),
    )
    has_start = col("starts")
    has_stop = col("stops")
    is_active = col("running")
    window = Window.partitionBy("id", "drug").orderBy("drugdate")
    last_state = last(when(has_start != has_stop, has_start), ignorenulls=True)
    was_active = coalesce(
        last_state.over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(False)
    )
    transitions = daily_events.withColumn("running", was_active).where(
        is_active != has_start
    )
    stop_event = struct(col("drugdate").alias("stop_date"), "stop_reason")
    episodes = transitions.withColumn(
        "end", when(has_stop, stop_event).otherwise(lead(stop_event).over(window))
    )
    return episodes.where(~is_active).select(
        "id", "drug", col("drugdate").alias("start_date"), "end.*"
    )
