"""A cohort's measures at the follow-up visits, and the baseline covariates that analyses adjust for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, inline, min_by

from firstdose.layout import MEASURES
from firstdose.operators.courses import first_starts
from firstdose.operators.measures import with_baseline_values
from firstdose.operators.timeline import Timeline
from firstdose.operators.visits import latest_value_aggregates, distinct_visits
from firstdose.plans.cohort import Cohort, Step

_BASELINE_COVARIATES = ("site_id", "age", "sex", *MEASURES)


def followup_measures(
    cohort: Cohort, measures: Sequence[str] = MEASURES, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per selected follow-up visit with its measures and their baseline values (prefixed ``base_``).

    A follow-up window selects either the first or the last visit of a day, so each day is pre-aggregated to those
    two. ``carry`` lists additional initiator columns to pass through.
    """
    records = cohort.visit_records(measures)
    initiators = cohort.initiators(Step.FOLLOWUP).select(
        "id", "druggrp", "base_visit", "followups", *carry
    )
    followups = with_baseline_values(initiators, records, measures).select(
        "*", inline("followups")
    )
    daily_measures = (
        distinct_visits(records, measures)
        .groupBy("id", "visitdate")
        .agg(
            *(min_by(name, "row_no").alias(f"first_{name}") for name in measures),
            *latest_value_aggregates(measures),
        )
    )
    return followups.join(daily_measures, ["id", "visitdate"]).selectExpr(
        *("id", "druggrp", "fu_grp", "visitdate", *carry),
        *(f"base_{name}" for name in measures),
        *(f"if(after_stop, first_{name}, {name}) AS {name}" for name in measures),
    )


def with_covariates(initiators: DataFrame, cohort: Cohort) -> DataFrame:
    """Add the baseline site, age, sex and measures, plus ``n_prior_drugs``, to each initiator row.

    ``n_prior_drugs`` counts the distinct eligible drugs started before the initiation, after normalizing names.
    """
    records = cohort.layout.select(
        cohort.exposures, "id", "generic_key", "generic_start_date", "drug_category"
    )
    starts = first_starts(records, cohort.protocol.categories).drop("drug")
    timeline = Timeline.of(initiators, "init_date", starts, "first_start")
    with_counts = timeline.with_columns(
        n_prior_drugs=count(timeline.event).over(timeline.earlier).cast("int")
    ).probes()
    enriched = with_baseline_values(
        with_counts,
        cohort.visit_records(_BASELINE_COVARIATES),
        _BASELINE_COVARIATES,
        prefix="",
    )
    return enriched.select(*initiators.columns, *_BASELINE_COVARIATES, "n_prior_drugs")


def covariates(cohort: Cohort) -> DataFrame:
    """Return one row per initiator with its initiation and baseline dates and the ``with_covariates`` columns."""
    return with_covariates(
        cohort.initiators(Step.BASELINE).select(
            "id", "druggrp", "init_date", "base_visit"
        ),
        cohort,
    )
