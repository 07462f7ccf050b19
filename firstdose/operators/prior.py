"""Step 2: the most recent eligible drug started before the initiation, with the reasons recorded for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, max_by, struct

from firstdose.functions.labels import Codebook, Labels, with_labels
from firstdose.layout import REASONS, Layout, require_columns_absent
from firstdose.operators.series import Series
from firstdose.operators.timeline import Timeline
from firstdose.protocol import DEFAULT_CATEGORIES

# Maps each output column to its source column in the prior course.
_SOURCE_COLUMNS = {"base_prev_generic": "generic_key"} | {
    f"base_prev_{reason}": reason for reason in REASONS
}
PRIOR_COLUMNS = tuple(_SOURCE_COLUMNS)

# Each (patient, date) pair is a separate series here, which already distributes a patient's rows.
_SLICES_PER_DAY = 32


def collapse_exposures(
    exposures: DataFrame,
    categories: Sequence[int] = DEFAULT_CATEGORIES,
    layout: Layout = Layout(),
) -> DataFrame:
    """Deduplicate eligible records to one row per patient, drug and start date.

    A course often has several records from when it was started, changed and stopped. Each reason field takes
    its last non-null value, independently of the others.
    """
    records = layout.select(
        exposures,
        "id",
        "row_no",
        "generic_key",
        "generic_start_date",
        "drug_category",
        *REASONS,
    )
    eligible = records.where("id IS NOT NULL AND generic_start_date IS NOT NULL").where(
        col("drug_category").isin(*categories)
    )
    return eligible.groupBy("id", "generic_key", "generic_start_date").agg(
        count("*").alias("n_records"),
        max_by("drug_category", "row_no").alias("drug_category"),
        *(
            expr(f"max_by({name}, if({name} IS NULL, NULL, row_no)) AS {name}")
            for name in REASONS
        ),
    )


def with_prior_therapy(
    initiations: DataFrame,
    exposures: DataFrame,
    categories: Sequence[int],
    layout: Layout,
    many_drug_patients: DataFrame | None = None,
) -> DataFrame:
    """Add the prior therapy to rows with an ``id`` and an ``init_date``. Expects one row per patient and drug or day.

    Ties between drugs started on the same day are broken by ascending name, with nulls last.
    """
    courses = collapse_exposures(exposures, categories, layout)
    sort_key = struct(isnull("generic_key").alias("unnamed"), *_SOURCE_COLUMNS.values())
    starts = courses.groupBy("id", "generic_start_date").agg(
        F.min(sort_key).alias("course")
    )
    timeline = Timeline.of(
        initiations,
        "init_date",
        starts,
        "generic_start_date",
        many_drugs=many_drug_patients,
    )
    with_prior = timeline.with_columns(
        _prior=timeline.nearest(timeline.earlier)
    ).probes()
    output_exprs = (
        f"_prior.course.{source} AS {name}" for name, source in _SOURCE_COLUMNS.items()
    )
    return with_prior.selectExpr("*", *output_exprs).drop("_prior")


def prior_labels(exposures: DataFrame, layout: Layout) -> Codebook:
    """Return labels for the prior therapy reason columns, copied from their source columns."""
    return {
        f"base_prev_{reason}": Labels.of(exposures, layout.name(reason))
        for reason in REASONS
    }


def add_prior_therapy(
    df: DataFrame,
    exposures: DataFrame,
    *,
    categories: Sequence[int] = DEFAULT_CATEGORIES,
    layout: Layout = Layout(),
) -> DataFrame:
    """Add to each row the latest drug in ``categories`` that was started strictly before its ``init_date``.

    The new columns are ``base_prev_generic`` and the six ``base_prev_reason`` columns. They are null for rows
    missing a patient ID, a date or an earlier drug. A patient may have any number of initiation dates.
    """
    require_columns_absent(df, PRIOR_COLUMNS)
    df = layout.numbered(df)
    series = Series.of(
        df,
        layout,
        layout.column(df, "init_date"),
        per=["_day"],
        n_slices=_SLICES_PER_DAY,
    )
    with_prior = with_prior_therapy(
        series.reduced(F.max("_day").alias("init_date")), exposures, categories, layout
    )
    enriched = series.extended(
        with_prior, PRIOR_COLUMNS, {name: col(name) for name in PRIOR_COLUMNS}
    )
    return with_labels(enriched, prior_labels(exposures, layout))
