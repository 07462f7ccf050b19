"""Clinical scores computed from visit measures and their baseline (``base_``) values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# Maximum value of each measure. All scales start at 0, and higher is worse.
SCALE_MAXIMUMS = {
    "tender_joints": 28,
    "swollen_joints": 28,
    "pt_global": 100,
    "md_global": 100,
    "pt_pain": 100,
    "disability": 24,
    "esr": 140,
}

ACTIVITY_MEASURES = ("tender_joints", "swollen_joints", "pt_global", "md_global")
RESPONSES = ("acr20", "acr50", "acr70", "macr20", "macr50", "macr70")

_RESPONSE_LEVELS = (20, 50, 70)
_JOINT_COUNTS = ("tender_joints", "swollen_joints")
_RATINGS = ("pt_global", "md_global", "pt_pain", "disability")


def with_responses(visits_df: DataFrame) -> DataFrame:
    """Add the ``RESPONSES`` columns as 0/1 flags, or null if a joint count is missing at the visit or at baseline.

    Both joint counts must improve by the threshold percentage, as must three of the other five measures (``acr``)
    or two of the other four, excluding ESR (``macr``). A measure counts as not improved if it is missing or its
    baseline is not positive. Integer percentages avoid floating-point errors at the thresholds.
    """
    improvement_template = (
        "coalesce(if(base_{0} > 0, 100 * (bigint(base_{0}) - {0}) DIV base_{0}, 0), 0)"
    )
    improvement_cols = {
        f"_gain_{name}": expr(improvement_template.format(name))
        for name in SCALE_MAXIMUMS
    }
    has_joint_counts = " AND ".join(
        f"{name} IS NOT NULL AND base_{name} IS NOT NULL" for name in _JOINT_COUNTS
    )

    def build_response_flag(
        percent: int, other_measures: tuple[str, ...], min_improved: int
    ) -> Column:
        joints_improved = " AND ".join(
            f"_gain_{name} >= {percent}" for name in _JOINT_COUNTS
        )
        n_improved = " + ".join(
            f"int(_gain_{name} >= {percent})" for name in other_measures
        )
        return expr(
            f"if({has_joint_counts}, int({joints_improved} AND {n_improved} >= {min_improved}), NULL)"
        )

    acr_cols = {
        f"acr{percent}": build_response_flag(percent, (*_RATINGS, "esr"), 3)
        for percent in _RESPONSE_LEVELS
    }
    macr_cols = {
        f"macr{percent}": build_response_flag(percent, _RATINGS, 2)
        for percent in _RESPONSE_LEVELS
    }
    return (
        visits_df.withColumns(improvement_cols)
        .withColumns(acr_cols | macr_cols)
        .drop(*improvement_cols)
    )


def disease_activity() -> Column:
    """Compute the Clinical Disease Activity Index: both joint counts plus both global ratings rescaled to 0-10."""
    tender, swollen, pt_global, md_global = (
        col(name).cast("double") for name in ACTIVITY_MEASURES
    )
    return tender + swollen + (pt_global + md_global) / 10
