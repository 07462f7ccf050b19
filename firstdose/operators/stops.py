"""Step 3: find the first stop and report it from the first visit on or after its date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from firstdose.functions.calendars import collect_dates
from firstdose.functions.labels import Codebook, Labels, with_labels
from firstdose.functions.names import Drugs, is_one_of
from firstdose.layout import REASONS, Layout, require_columns_absent
from firstdose.operators.series import (
    Series,
    event_status_columns,
    with_reporting_visit,
)

# Maps each output column to its source field in the stop record.
_SOURCE_COLUMNS = {"first_stop_date": "stop.generic_stop_date"} | {
    f"stop_{reason}": f"stop.{reason}" for reason in REASONS
}
STOP_COLUMNS = ("has_stop", "cumstop", *_SOURCE_COLUMNS)
STOP_ROLES = ("generic_stop_date", "row_no", *REASONS)

# Variable label template for the reason columns; the placeholder takes "reason 1", "reason 1 category" and so on.
_VARIABLE_LABEL = "First stop {} for initiator, from stop visit forward"


def first_stop() -> Column:
    """Aggregate exposures to the record with the earliest stop date, as a struct; ties go to the lowest ``row_no``."""
    return F.min(when(isnotnull("generic_stop_date"), struct(*STOP_ROLES)))


def with_stop_visit(series: DataFrame) -> DataFrame:
    """Add the ``stop_visit`` and the stop's values to rows with a ``calendar`` and a first ``stop``.

    The added columns are null if there is no visit on or after the stop.
    """
    return with_reporting_visit(
        series, "stop_visit", "stop.generic_stop_date", _SOURCE_COLUMNS
    )


def stop_columns(date_col: str) -> dict[str, Column]:
    """Build the status columns, as of ``date_col``, for the stop found by ``with_stop_visit``."""
    has_stop, cumstop, value_columns = event_status_columns(
        "stop_visit", date_col, _SOURCE_COLUMNS
    )
    return {"has_stop": has_stop, "cumstop": cumstop, **value_columns}


def stop_labels(exposures: DataFrame, layout: Layout) -> Codebook:
    """Return the stop reason codebook: each source column's value labels with a new variable label."""
    return {
        f"stop_{reason}": replace(
            Labels.of(exposures, layout.name(reason)),
            variable=_VARIABLE_LABEL.format(reason.replace("_", " ")),
        )
        for reason in REASONS
    }


def add_first_stop(
    visits: DataFrame,
    exposures: DataFrame,
    drugs: Drugs = None,
    *,
    per: Sequence[str] = (),
    layout: Layout = Layout(),
) -> DataFrame:
    """Flag in ``visits`` each patient's first stop of one drug, of any drug in a list, or of any drug at all.

    ``has_stop`` is 1 on rows of the first visit day on or after the stop. ``cumstop`` is 1 on those rows, later
    rows and undated rows. Where ``cumstop`` is 1, ``first_stop_date`` and the six ``stop_reason`` columns are
    populated from the stop record. No rows are dropped. ``per`` lists extra grouping columns within a patient.
    """
    require_columns_absent(visits, (*STOP_COLUMNS, "stop_visit"))
    visits = layout.numbered(visits)
    records = layout.select(exposures, "id", "generic_key", *STOP_ROLES)
    stop_records = records.where(
        is_one_of(col("generic_key"), drugs) & isnotnull("generic_stop_date")
    )
    first_stops = stop_records.groupBy("id").agg(first_stop().alias("stop"))
    series = Series.of(visits, layout, layout.column(visits, "visitdate"), per)
    series_results = with_stop_visit(
        series.reduced(collect_dates("_day").alias("calendar")).join(
            first_stops, "id", "left"
        )
    )
    flagged_visits = series.extended(
        series_results, ("stop_visit", *_SOURCE_COLUMNS), stop_columns("_day")
    )
    return with_labels(flagged_visits, stop_labels(exposures, layout))
