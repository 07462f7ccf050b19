"""Follow-up in counting-process format, the input for survival models with time-varying covariates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_prepend,
    arrays_zip,
    col,
    datediff,
    greatest,
    inline,
    isnotnull,
    last,
    max_by,
    when,
)

from firstdose.layout import MEASURES
from firstdose.operators.visits import is_valid_visit
from firstdose.plans.cohort import Cohort, Step


def treatment_intervals(
    cohort: Cohort, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Split each initiator's time from initiation to last visit at every visit day, the stop and the switch.

    Each interval has its endpoints in days since initiation, the treatment state at both, and the last known value of
    each measure at its start. Measures are forward-filled over visit days once per patient, before the join fans
    rows out per drug.
    """
    latest_values = (
        max_by(name, when(isnotnull(name), col("row_no"))).alias(name)
        for name in measures
    )
    daily_measures = (
        cohort.visit_records(measures)
        .where(is_valid_visit())
        .groupBy("id", "visitdate")
        .agg(*latest_values)
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("visitdate")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = {
        name: last(name, ignorenulls=True).over(preceding_window) for name in measures
    }
    visit_intervals = daily_measures.withColumns(
        forward_filled | {"previous_visit": F.max("visitdate").over(preceding_window)}
    )

    event_columns = ("first_stop_date", "switch_start_date")
    initiators = cohort.initiators(Step.SWITCH).select(
        "id", "druggrp", "init_date", *event_columns
    )
    followup_intervals = cohort.paired(
        visit_intervals, initiators, col("visitdate")
    ).where("visitdate > init_date")
    start = greatest("previous_visit", "init_date")
    end = col("visitdate")
    split_dates = array_distinct(
        F.filter(array(*event_columns), lambda day: (start < day) & (day < end))
    )
    bounds = arrays_zip(
        array_prepend(split_dates, start).alias("from"),
        array_append(split_dates, end).alias("to"),
    )
    return followup_intervals.select("*", inline(bounds)).select(
        *("id", "druggrp"),
        *(
            datediff(bound, "init_date").alias(f"{bound}_day")
            for bound in ("from", "to")
        ),
        *(
            _treatment_state(col(bound)).alias(f"{bound}_state")
            for bound in ("from", "to")
        ),
        *measures,
    )


def _treatment_state(as_of_date: Column) -> Column:
    has_switched = col("switch_start_date") <= as_of_date
    has_stopped = col("first_stop_date") <= as_of_date
    return (
        when(has_switched, "switched").when(has_stopped, "stopped").otherwise("on_drug")
    )
