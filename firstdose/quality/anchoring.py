"""Audits of cohort inclusion, baseline visit selection and attrition."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from firstdose.functions.calendars import has_date_between
from firstdose.functions.dates import same_month
from firstdose.operators.baseline import (
    baseline_range,
    first_initiation,
    is_initiation,
    with_base_visit,
)
from firstdose.operators.visits import distinct_visits
from firstdose.plans.cohort import Cohort, Step


def _baseline_tier(visitdate: Column) -> Column:
    init_date = col("init_date")
    in_init_month = same_month(visitdate, init_date)
    return (
        when(visitdate == init_date, "exact")
        .when(in_init_month, "same_month")
        .otherwise("earlier")
    )


def _with_baseline_tier(cohort: Cohort, cutoff_days: int) -> DataFrame:
    base_visit = col("base_visit")
    exclusion_reason = when(isnull("calendar"), "no_visits").when(
        base_visit.isNull(), "out_of_range"
    )
    baseline_df = with_base_visit(
        cohort.with_calendars(cohort.initiations(), "left"), cutoff_days
    )
    return baseline_df.withColumns(
        {
            "tier": exclusion_reason.otherwise(_baseline_tier(base_visit)),
            "offset_days": datediff(base_visit, "init_date"),
        }
    )


def _candidate_days(cutoff_days: int) -> Column:
    start_date, end_date = baseline_range(col("init_date"), cutoff_days)
    return F.filter("calendar", lambda day: day.between(start_date, end_date))


def ranked_candidates(cohort: Cohort) -> DataFrame:
    """Rank each initiation's candidate baseline dates by ``preference``, where 1 is the selected baseline.

    The remaining candidates show the fallback order if that visit is withdrawn or has missing measures.
    """
    init_date = col("init_date")

    def sort_key(day: Column) -> Column:
        offset = datediff(day, init_date)
        return struct(
            ~same_month(day, init_date), F.abs(offset), -offset, day.alias("visitdate")
        )

    sorted_dates = sort_array(
        transform(_candidate_days(cohort.protocol.cutoff_days), sort_key)
    )
    initiations = cohort.with_calendars(cohort.initiations())
    candidates = initiations.select(
        "id", "druggrp", "init_date", posexplode(sorted_dates).alias("place", "day")
    )
    visitdate = col("day.visitdate")
    return candidates.select(
        *("id", "druggrp", "init_date"),
        (col("place") + 1).alias("preference"),
        visitdate,
        _baseline_tier(visitdate).alias("tier"),
        datediff(visitdate, init_date).alias("offset_days"),
    )


def anchor_audit(cohort: Cohort) -> DataFrame:
    """Return one row per first initiation with its baseline tier or exclusion reason and its candidate date count."""
    cutoff_days = cohort.protocol.cutoff_days
    n_candidates = coalesce(array_size(_candidate_days(cutoff_days)), lit(0)).cast(
        "bigint"
    )
    return (
        _with_baseline_tier(cohort, cutoff_days)
        .withColumn("n_candidates", n_candidates)
        .drop("calendar")
    )


def cutoff_sensitivity(
    cohort: Cohort, cutoffs: Sequence[int] = (0, 30, 90, 183, 365)
) -> DataFrame:
    """Count initiations by baseline tier per drug and cutoff, with the mean lookback of the ``earlier`` tier.

    A shorter cutoff can exclude a baseline but never change it, so baselines are computed once at the longest cutoff.
    """
    baseline_df = _with_baseline_tier(cohort, max(cutoffs)).withColumn(
        "cutoff_days", explode(lit(sorted(set(cutoffs))))
    )
    tier = col("tier")
    lookback_days = -col("offset_days")
    has_earlier_baseline = (tier == "earlier") & (lookback_days <= col("cutoff_days"))
    return baseline_df.groupBy("druggrp", "cutoff_days").agg(
        count_if(tier == "exact").alias("n_exact"),
        count_if(tier == "same_month").alias("n_same_month"),
        count_if(has_earlier_baseline).alias("n_earlier"),
        count_if(~tier.isin("exact", "same_month") & ~has_earlier_baseline).alias(
            "n_lost"
        ),
        avg(when(has_earlier_baseline, lookback_days)).alias("mean_earlier_days"),
    )


def attrition(cohort: Cohort) -> DataFrame:
    """Count the patients remaining per drug after each successive cohort rule, for the study's flow chart."""
    patient_drugs = (
        cohort.drug_records()
        .groupBy("id", "druggrp")
        .agg(
            bool_or(is_initiation()).alias("flagged"),
            first_initiation().alias("init_date"),
        )
    )
    calendar = col("calendar")
    init_date = col("init_date")
    windows = cohort.protocol.windows

    def has_visit_between(first_day: int, last_day: int) -> Column:
        return has_date_between(
            calendar, date_add(init_date, first_day), date_add(init_date, last_day)
        )

    rules = {
        "n_exposed": lit(True),
        "n_flagged": col("flagged"),
        "n_dated": init_date.isNotNull(),
        "n_with_visits": calendar.isNotNull(),
        "n_anchored": has_date_between(
            calendar, *baseline_range(init_date, cohort.protocol.cutoff_days)
        ),
        "n_followed": has_visit_between(
            min(w.first_day for w in windows), max(w.last_day for w in windows)
        ),
        "n_complete": reduce(
            and_, (has_visit_between(w.first_day, w.last_day) for w in windows)
        ),
    }
    cumulative_rules = zip(rules, accumulate(rules.values(), and_), strict=True)
    joined_df = cohort.with_calendars(patient_drugs, "left")
    return joined_df.groupBy("druggrp").agg(
        *(count_if(passed).alias(name) for name, passed in cumulative_rules)
    )


def find_duplicate_keys(cohort: Cohort) -> DataFrame:
    """The patient, drug and visit date combinations that the initiator table holds more than once."""
    multi_visit_dates = (
        distinct_visits(cohort.visit_records())
        .groupBy("id", "visitdate")
        .agg(
            count("*").alias("n_visits"),
            F.min("indexn").alias("min_indexn"),
            F.max("indexn").alias("max_indexn"),
        )
        .where("n_visits > 1")
    )
    initiators = cohort.initiators(Step.BASELINE).select("id", "druggrp", "base_visit")
    duplicates = cohort.paired(multi_visit_dates, initiators, col("visitdate")).where(
        "visitdate >= base_visit"
    )
    at_baseline = (col("visitdate") == col("base_visit")).alias("at_baseline")
    return duplicates.select(
        "id",
        "druggrp",
        "visitdate",
        "n_visits",
        "min_indexn",
        "max_indexn",
        at_baseline,
    )
