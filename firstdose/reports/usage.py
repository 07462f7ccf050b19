"""Drug usage reports: active drugs per visit and monthly patient counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    month,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from firstdose.operators.courses import drug_courses
from firstdose.operators.scans import Scan
from firstdose.operators.visits import visit_days
from firstdose.protocol import CONVENTIONAL

_MONTHLY_COUNT_COLUMNS = ("n_patients", "n_starting", "n_stopping")
_VISITS_PER_BLOCK = 32
_OPEN_END_SENTINEL = 2**31 - 1


def _get_usage_changes(exposures: DataFrame, categories: Sequence[int]) -> DataFrame:
    """Return the days on which any ``use`` flag (active, conventional, eligible) changes, per patient and drug.

    Days are epoch days. Open-ended courses stop at a maximum sentinel value, so every usage interval has an end event.
    """
    category = col("drug_category")
    flags = {
        "active": lit(True),
        "conventional": category == CONVENTIONAL,
        "eligible": category.isin(*categories),
    }
    courses = drug_courses(
        exposures,
        also=[bool_or(condition).alias(flag) for flag, condition in flags.items()],
    )
    start_day = "unix_date(start_date)"
    stop_day = f"coalesce(unix_date(stop_date), {_OPEN_END_SENTINEL})"
    events = courses.selectExpr(
        "*", f"stack(2, {start_day}, 1, {stop_day}, -1) AS (day, step)"
    )
    window = Window.partitionBy("id", "drug").orderBy("day")
    flag_columns = (
        (expr(f"sum(if({flag}, step, 0))").over(window) > 0).alias(flag)
        for flag in flags
    )
    states = events.select("id", "drug", "day", struct(*flag_columns).alias("use"))
    return (
        states.withColumn("before", lag("use").over(window))
        .where("NOT use <=> before")
        .drop("before")
    )


def get_active_drugs(
    visits: DataFrame, exposures: DataFrame, categories: Sequence[int]
) -> DataFrame:
    """For each visit day, return the drugs with a course that has started and not yet stopped.

    Visit days and usage changes are numbered in one ``Scan`` per patient. Each usage interval becomes a range of
    visit numbers, so the cost scales with the output size rather than with visits times courses.
    Each visit is also an interval, with a null drug, covering only its own number. To reduce skew, intervals are split
    into blocks of visit numbers and repartitioned by block before exploding, which spreads a patient across tasks.
    """
    visit_events = visit_days(visits).withColumn("day", unix_date("visitdate"))
    is_visit = isnotnull("visitdate")
    timeline = visit_events.unionByName(
        _get_usage_changes(exposures, categories), allowMissingColumns=True
    )
    scan = Scan.of(timeline, ["day", "visitdate", "drug"], sized_like=exposures)
    numbered_events = (
        scan.with_earlier(first=(F.sum, is_visit.cast("int"))).rows().fillna(0, "first")
    )
    next_change = lead("first").over(Window.partitionBy("id", "drug").orderBy("day"))
    intervals = numbered_events.withColumn(
        "last", when(is_visit, col("first")).otherwise(next_change - 1)
    )
    active_intervals = intervals.where(
        (is_visit | col("use.active")) & (col("first") <= col("last"))
    )
    drug_names = array_join(sort_array(collect_list("drug")), "|")
    block_starts = sequence(
        col("first") - col("first") % _VISITS_PER_BLOCK, "last", lit(_VISITS_PER_BLOCK)
    )
    visit_numbers = sequence(
        greatest("first", "block"), least("last", col("block") + _VISITS_PER_BLOCK - 1)
    )
    return (
        active_intervals.select(
            "id",
            "visitdate",
            "drug",
            "use.conventional",
            "use.eligible",
            "first",
            "last",
        )
        .withColumn("block", explode(block_starts))
        .repartition("id", "block")
        .withColumn("visit_no", explode(visit_numbers))
        .groupBy("id", "block", "visit_no")
        .agg(
            F.max("visitdate").alias("visitdate"),
            count("drug").cast("int").alias("n_drugs"),
            when(count("drug") > 0, drug_names).alias("drugs"),
            (count_if("conventional") > 0).alias("on_conventional"),
            (count_if("eligible") > 0).alias("on_eligible"),
        )
        .drop("block", "visit_no")
    )


def _build_month_ranges(courses: DataFrame, last_month_index: Column) -> DataFrame:
    """Build inclusive month ranges, ``first`` to ``last``, that each add one to a drug's count named by ``kind``.

    To count each patient once, months covered by earlier courses are trimmed and start/stop months are deduplicated.
    """
    window = Window.partitionBy("id", "drug")
    end = coalesce("stop", last_month_index)
    prior_end = F.max(end).over(
        window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    )

    def dedupe(month_col: str) -> Column:
        return when(
            ~col(month_col).eqNullSafe(lag(month_col).over(window.orderBy(month_col))),
            col(month_col),
        )

    bounds = {
        "uncovered": greatest("start", prior_end + 1),
        "end": end,
        "start": dedupe("start"),
        "stop": dedupe("stop"),
    }
    stack_expr = "stack(3, 'n_patients', uncovered, end, 'n_starting', start, start, 'n_stopping', stop, stop)"
    return (
        courses.withColumns(bounds)
        .selectExpr("drug", f"{stack_expr} AS (kind, first, last)")
        .dropna()
    )


def compute_monthly_usage(
    exposures: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count distinct patients per drug and month with a course that overlaps, starts in or stops in that month.

    Identical month ranges are pre-aggregated before exploding to avoid generating one row per patient
    and month.
    """

    def to_month_index(date_col: Column | str) -> Column:
        return (
            (year(date_col) - first_month.year) * 12
            + month(date_col)
            - first_month.month
        )

    last_month_index = to_month_index(lit(last_month))
    courses = drug_courses(exposures).withColumns(
        {"start": to_month_index("start_date"), "stop": to_month_index("stop_date")}
    )
    return (
        _build_month_ranges(courses, last_month_index)
        .withColumns(
            {
                "first": greatest("first", lit(0)),
                "last": least("last", last_month_index),
            }
        )
        .where("first <= last")
        .groupBy("drug", "kind", "first", "last")
        .count()
        .withColumn("month", explode(sequence("first", "last")))
        .groupBy(
            "drug",
            add_months(lit(first_month.replace(day=1)), "month").alias("month_start"),
        )
        .agg(
            *(
                expr(f"sum(if(kind = '{metric}', count, 0)) AS {metric}")
                for metric in _MONTHLY_COUNT_COLUMNS
            )
        )
    )
