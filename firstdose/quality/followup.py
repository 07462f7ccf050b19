"""Audits of follow-up visit selection, stop reporting delays and outstanding visits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    arrays_zip,
    col,
    date_add,
    datediff,
    inline,
    isnull,
    lit,
    map_filter,
    map_values,
    max_by,
    size,
    struct,
    when,
)

from firstdose.functions.calendars import (
    has_date_between,
    collect_dates,
    first_date_on_or_after,
)
from firstdose.operators.followup import window_array
from firstdose.operators.visits import is_valid_visit
from firstdose.plans.cohort import Cohort, Step, with_followups
from firstdose.protocol import FollowupWindow


def rule_audit(cohort: Cohort) -> DataFrame:
    """Return each selected follow-up visit with its candidate count, offset from the target day and selection rule."""
    followups = cohort.initiators(Step.FOLLOWUP, same_day_rows=True).select(
        "*", inline("followups")
    )
    window_start = date_add("init_date", "first_day")
    window_end = date_add("init_date", "last_day")
    daily_stats = map_values(
        map_filter("day_rows", lambda day, _: day.between(window_start, window_end))
    )
    n_candidates = aggregate(
        daily_stats, lit(0).cast("bigint"), lambda acc, stats: acc + stats["count"]
    )
    visitdate = col("visitdate")
    stop_date = col("first_stop_date")
    rule = (
        when(col("n_candidates") == 1, "single")
        .when(stop_date.isNull() | (stop_date > window_end), "nearest")
        .when(stop_date < window_start, "earliest")
        .when(visitdate == stop_date, "on_stop")
        .when(visitdate > stop_date, "after_stop")
        .otherwise("before_stop")
    )
    target_offset = datediff(visitdate, "init_date") - col("target_day")
    selected_visits = followups.where(visitdate.isNotNull()).withColumn(
        "n_candidates", n_candidates
    )
    return selected_visits.select(
        "id",
        "druggrp",
        "fu_grp",
        "visitdate",
        "n_candidates",
        target_offset.alias("off_target"),
        rule.alias("decided_by"),
    )


def compare_window_definitions(
    cohort: Cohort, definitions: Mapping[str, Sequence[FollowupWindow]]
) -> DataFrame:
    """Return the time points where the window definitions select different dates, in ``<name>_visit`` columns."""
    labels = {
        tuple(window.fu_grp for window in windows) for windows in definitions.values()
    }
    if len(labels) != 1:
        raise ValueError(
            f"the definitions must list the same time points in the same order, got {sorted(labels)}"
        )
    initiators = cohort.initiators(Step.STOP)
    for name, windows in definitions.items():
        initiators = with_followups(initiators, windows, f"{name}_visit")
    visit_columns = [f"{name}_visit" for name in definitions]
    visit_dates = [col(name)["visitdate"].alias(name) for name in visit_columns]
    zipped_dates = arrays_zip(lit(list(labels.pop())).alias("fu_grp"), *visit_dates)
    has_mismatch = size(array_distinct(array(*visit_columns))) > 1
    return initiators.select("id", "druggrp", inline(zipped_dates)).where(has_mismatch)


def stop_timing(cohort: Cohort) -> DataFrame:
    """Return each first stop with the delay to the next visit, if any, and whether the stop precedes initiation."""
    stop_records = cohort.drug_records("generic_stop_date").where(
        "generic_stop_date IS NOT NULL"
    )
    stops = stop_records.groupBy("id", "druggrp").agg(
        collect_dates("generic_stop_date").alias("stop_days")
    )
    first_stop = array_min("stop_days")
    init_date = col("init_date")
    timing_df = (
        cohort.initiators(Step.BASELINE)
        .join(stops, ["id", "druggrp"])
        .select(
            "id",
            "druggrp",
            "init_date",
            first_stop.alias("first_stop_date"),
            first_date_on_or_after(col("stop_days"), init_date).alias(
                "stop_since_init"
            ),
            first_date_on_or_after(col("calendar"), first_stop).alias("stop_visit"),
        )
    )
    status = (
        when(isnull("stop_visit"), "hidden")
        .when(col("first_stop_date") < init_date, "before_initiation")
        .otherwise("shown")
    )
    return timing_df.withColumns(
        {"delay_days": datediff("stop_visit", "first_stop_date"), "status": status}
    )


def due_list(cohort: Cohort, as_of: date) -> DataFrame:
    """Return initiators with no visit in a window that is open on ``as_of``, with the site of their latest visit."""
    window_start = date_add("init_date", "first_day")
    window_end = date_add("init_date", "last_day")
    windows = cohort.protocol.windows
    in_follow_up = datediff(lit(as_of), "init_date") <= max(
        window.last_day for window in windows
    )
    due_df = (
        cohort.initiators(Step.BASELINE)
        .where(in_follow_up)
        .select("*", inline(window_array(windows)))
        .where(
            lit(as_of).between(window_start, window_end)
            & ~has_date_between(col("calendar"), window_start, window_end)
        )
        .withColumns(
            {"due_on": date_add("init_date", "target_day"), "closes_on": window_end}
        )
    )
    last_site = max_by("site_id", struct("visitdate", "row_no"))
    sites = (
        cohort.visit_records(["site_id"])
        .where(is_valid_visit())
        .groupBy("id")
        .agg(last_site.alias("site_id"))
    )
    return due_df.select(
        "id", "druggrp", "fu_grp", "due_on", "closes_on", "last_visit"
    ).join(sites, "id")
