"""The three categories of reasons for changing or stopping a drug."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

EFFECTIVENESS = 1
SAFETY = 2
OTHER_REASON = 9

# Reason codes by category. All remaining codes map to "other", whether or not they are listed on the form.
EFFECTIVENESS_CODES = (10, 13, 14, 15, 16)
SAFETY_CODES = (1, 2, 3, 7, 18, 19, 20)


def reason_category(code: Column) -> Column:
    """Map a reason code to its category, preserving nulls."""
    return (
        when(code.isin(*EFFECTIVENESS_CODES), EFFECTIVENESS)
        .when(code.isin(*SAFETY_CODES), SAFETY)
        .when(code.isNotNull(), OTHER_REASON)
    )


def category_name(category: Column) -> Column:
    """Map a reason category to ``effectiveness``, ``safety`` or ``other``, preserving nulls."""
    return (
        when(category == EFFECTIVENESS, "effectiveness")
        .when(category == SAFETY, "safety")
        .when(category.isNotNull(), "other")
    )
