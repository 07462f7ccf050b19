"""Data quality checks for source records that the cohort rules would silently drop or misinterpret."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    min_by,
    percentile,
    to_date,
    when,
    year,
)

from firstdose.functions.names import clean_name
from firstdose.layout import REASONS, VISIT_KEY
from firstdose.operators.joins import null_safe_join
from firstdose.operators.repeats import with_duplicate_flag
from firstdose.operators.visits import is_valid_visit
from firstdose.sources.schemas import EXPOSURE_DATA_COLUMNS, validate_schema
from firstdose.sources.store import publish

KnownCodes = Mapping[str, Collection[int]]


def _build_exposure_rules(known_codes: KnownCodes) -> dict[str, Column]:
    raw_name = col("generic_key")
    cleaned_name = clean_name("generic_key")
    init_flag = col("init_generic")
    codes_by_column = {
        column: list(known_codes.get(column, ()))
        for column in ("drug_category", *REASONS)
    }
    unknown_checks = (
        isnotnull(column) & ~col(column).isin(codes)
        for column, codes in codes_by_column.items()
    )
    return {
        "no_id": isnull("id"),
        "no_drug": raw_name.isNull() | (cleaned_name == ""),
        "odd_spelling": (cleaned_name != "") & (cleaned_name != raw_name),
        "no_start": isnull("generic_start_date"),
        "stop_before_start": col("generic_stop_date") < col("generic_start_date"),
        "bad_flag": init_flag.isNull() | ~init_flag.isin(0, 1),
        "no_category": isnull("drug_category"),
        "unknown_code": reduce(or_, unknown_checks),
        "repeat": col("is_repeat"),
    }


def validate_exposures(
    exposures: DataFrame, known_codes: KnownCodes, folder: str
) -> DataFrame:
    """Return one row per exposure record and violated rule.

    Writes the full invalid records, with their violated ``rules``, to ``<folder>/offending_rows``, and the
    violation count per rule to ``<folder>/rule_counts``.
    """
    validate_schema(exposures.schema, "exposures_a")
    rules = _build_exposure_rules(known_codes)
    violated_rules = array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    flagged = with_duplicate_flag(exposures, EXPOSURE_DATA_COLUMNS).where(
        reduce(or_, rules.values())
    )
    invalid_records = publish(
        flagged.withColumn("rules", violated_rules).drop("is_repeat"),
        f"{folder}/offending_rows",
    )
    counts = invalid_records.agg(
        *(count_if(array_contains("rules", name)).alias(name) for name in rules)
    )
    publish(
        counts.unpivot([], list(rules), "rule_name", "n_rows"), f"{folder}/rule_counts"
    )
    return invalid_records.select("row_no", "id", explode("rules").alias("rule_name"))


def compute_site_quality_metrics(
    visits: DataFrame, late_after_days: int = 60
) -> DataFrame:
    """Count invalid, duplicate and late visit records, and compute the exact median delay, per site and entry year.

    The median is computed from a histogram of the delays, so memory use does not grow with the size of the site.
    """
    group_cols = ["site_id", "entry_year"]
    records = visits.withColumns(
        {"entered_on": to_date("entered_at"), "entry_year": year("entered_at")}
    )
    totals = records.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_patients"),
        count_if(~is_valid_visit()).alias("n_unusable"),
    )
    deduplicated = (
        records.where(is_valid_visit())
        .groupBy(*VISIT_KEY)
        .agg(
            *(
                min_by(name, "row_no").alias(name)
                for name in (*group_cols, "entered_on")
            )
        )
    )
    histogram = deduplicated.groupBy(
        *group_cols, datediff("entered_on", "visitdate").alias("delay")
    ).count()
    delay_stats = histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("n_first"),
        F.sum(when(col("delay") > late_after_days, col("count"))).alias("n_late"),
        percentile("delay", 0.5, col("count")).alias("median_delay"),
    )
    metrics = null_safe_join(totals, delay_stats, group_cols, "left").fillna(
        0, ["n_first", "n_late"]
    )
    n_duplicates = col("n_rows") - col("n_unusable") - col("n_first")
    return metrics.select(
        *totals.columns, n_duplicates.alias("n_repeats"), "n_late", "median_delay"
    )
