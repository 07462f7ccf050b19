"""Pool the initiators of multiple registries into one table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    year,
)

from firstdose.plans.cohort import Cohort
from firstdose.sources.store import publish


def pool_registries(cohorts: Mapping[str, Cohort], path: str) -> DataFrame:
    """Store the named registries' initiator tables as one, with a ``registry`` column, and return it as read back."""
    dfs = (
        cohort.table().select(lit(name).alias("registry"), "*")
        for name, cohort in cohorts.items()
    )
    return publish(reduce(DataFrame.unionByName, dfs), path)


def summarise_pool(pooled_df: DataFrame) -> DataFrame:
    """Count patients, initiators and their outcomes per registry and year of initiation, with rollup totals.

    The same ID in two registries refers to different patients.
    """
    outcomes = {
        "n_with_prior": isnotnull("base_prev_generic"),
        "n_stopped": col("cumstop") == 1,
        "n_switched": col("cumswitch") == 1,
        "n_seen_12": col("fu_grp") == 12,
    }
    initiators_df = pooled_df.groupBy(
        "registry", "id", "druggrp", year("init_date").alias("init_year")
    ).agg(*(bool_or(condition).alias(name) for name, condition in outcomes.items()))
    return initiators_df.rollup("registry", "init_year").agg(
        count_distinct("registry", "id").alias("n_patients"),
        count("*").alias("n_initiators"),
        *(count_if(name).alias(name) for name in outcomes),
    )
