"""Recode raw drug events into the columns that the cohort steps expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, when

from firstdose.functions.names import clean_name
from firstdose.functions.reasons import (
    EFFECTIVENESS,
    OTHER_REASON,
    SAFETY,
    category_name,
    reason_category,
)
from firstdose.operators.guards import UniqueKey
from firstdose.operators.joins import null_safe_join
from firstdose.protocol import OTHER_DRUG

_REASON_FIELDS = ("reason1", "reason2", "reason3")

DRUG_CLASSES_UNIQUE_KEY = UniqueKey("drug_classes", ("drug_name",))


def with_drug_category(
    events: DataFrame, drug_classes: DataFrame, drug_column: str = "drugkey"
) -> DataFrame:
    """Add ``drug_category`` by looking up the normalized drug name. Null and unmatched names default to "other".

    A duplicate name in ``drug_classes`` fails the job because it would duplicate that drug's events.
    """
    classes = DRUG_CLASSES_UNIQUE_KEY.enforced(drug_classes)
    category_lookup = classes.select(
        col("drug_name").alias("_listed"), col("drug_category").alias("_category")
    )
    joined = events.join(
        category_lookup, clean_name(drug_column) == col("_listed"), "left"
    )
    return joined.withColumn(
        "drug_category", coalesce("_category", lit(OTHER_DRUG))
    ).drop("_listed", "_category")


def events_as_exposures(events: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Add the drug category, reason category codes and names, and start and stop dates to each drug event.

    An event is a start if ``st`` is non-null and a stop if ``stp`` is non-null, even when the value is 0.
    """
    categories = {
        f"{field}_3cat": reason_category(col(field)) for field in _REASON_FIELDS
    }
    category_names = {
        f"{category}_f": category_name(col(category)) for category in categories
    }
    dates = {
        "drug_start_date": when(isnotnull("st"), col("drugdate")),
        "drug_stop_date": when(isnotnull("stp"), col("drugdate")),
    }
    return (
        with_drug_category(events, drug_classes)
        .withColumns(categories)
        .withColumns(category_names | dates)
    )


def recode_crosstab(events: DataFrame, field: str = "reason1") -> DataFrame:
    """Cross-tabulate a reason field's codes against the observed categories, including nulls and zero counts."""
    category = f"{field}_3cat"
    codes = (
        events.groupBy(field)
        .count()
        .withColumn("own_category", reason_category(col(field)))
    )
    cells = codes.withColumn(
        category, explode(lit([EFFECTIVENESS, SAFETY, OTHER_REASON, None]))
    )
    observed = null_safe_join(
        cells,
        codes.select(col("own_category").alias(category)),
        [category],
        "left_semi",
    )
    n_rows = when(
        col(category).eqNullSafe(col("own_category")), col("count")
    ).otherwise(0)
    return observed.select(field, category, n_rows.alias("n_rows"))
