"""Approximate aggregates using mergeable sketches, plus seeded sampling and bootstrapping."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
    year,
)

from firstdose.functions.names import clean_name
from firstdose.operators.baseline import is_initiation
from firstdose.operators.courses import named_starts

# Sketches keep 2**14 entries, for a standard error below one percent.
_SKETCH_LG_K = 14
_BLOCK_PAIRS_PER_TASK = 16


def estimate_patient_counts(exposures: DataFrame) -> DataFrame:
    """Count initiation records and approximate distinct patients by drug and year, with subtotals and a grand total.

    One HyperLogLog sketch is built per drug and year; the totals merge those sketches.
    """
    initiations = exposures.where(is_initiation()).dropna(
        subset=["id", "generic_key", "generic_start_date"]
    )
    sketches = initiations.groupBy(
        clean_name("generic_key").alias("drug"),
        year("generic_start_date").alias("start_year"),
    ).agg(
        count("*").alias("n_records"),
        hll_sketch_agg("id", _SKETCH_LG_K).alias("patients"),
    )
    return sketches.cube("drug", "start_year").agg(
        F.sum("n_records").alias("n_records"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    )


def estimate_days_to_stop_percentiles(
    durations: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Compute approximate percentiles of days on drug, per drug, for patients who stopped."""
    quantiles = percentile_approx(
        "days", [percentile / 100 for percentile in percentiles], accuracy=1_000
    )
    percentile_cols = (
        quantiles[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    )
    return (
        durations.where("stopped")
        .groupBy("druggrp")
        .agg(count("*").alias("n_stops"), *percentile_cols)
    )


def estimate_cohort_overlap(
    exposures: DataFrame, categories: Sequence[int]
) -> DataFrame:
    """Estimate the union and intersection sizes of the initiator cohorts for each pair of eligible drugs.

    Each drug is aggregated to one Theta sketch, avoiding a patient-level self-join. The result needs a row per drug
    pair, so the sketches are hashed into blocks and an equi-join distributes the pairs across tasks.
    """
    sketches = (
        named_starts(exposures.where(is_initiation()), categories)
        .groupBy("drug")
        .agg(theta_sketch_agg("id", _SKETCH_LG_K).alias("patients"))
    )
    n_partitions = int(exposures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = isqrt(_BLOCK_PAIRS_PER_TASK * n_partitions)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return sketches.select(
            col("drug").alias(f"drug_{side}"),
            col("patients").alias(side),
            pmod(F.hash("drug"), lit(n_blocks)).alias(f"block_{side}"),
            explode(sequence(lit(0), lit(n_blocks - 1))).alias(f"block_{other_side}"),
        ).repartition(n_partitions, "block_a", "block_b")

    pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["block_a", "block_b"])
        .where("drug_a < drug_b")
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", _SKETCH_LG_K))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "drug_a",
        "drug_b",
        union_size.alias("approx_either"),
        intersection_size.alias("approx_both"),
    )


def sample_per_drug(
    initiators: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of up to ``sample_size`` initiators per drug, with sampling weights.

    Rows are ranked by a seeded hash of patient and drug, so the sample is independent of row order and partitioning.
    Spark keeps only each task's first ``sample_size`` rows per drug before the shuffle.
    """
    sample_window = Window.partitionBy("druggrp").orderBy(
        xxhash64(lit(seed), "druggrp", "id"), "id"
    )
    ranked = initiators.select(
        "druggrp", row_number().over(sample_window).alias("draw_no"), "id", "init_date"
    )
    cohort_sizes = initiators.groupBy("druggrp").agg(count("*").alias("n_initiators"))
    weight = col("n_initiators") / least("n_initiators", lit(sample_size))
    return (
        ranked.where(col("draw_no") <= sample_size)
        .join(cohort_sizes, "druggrp")
        .withColumn("weight", weight)
    )


def bootstrap_means(
    changes: DataFrame, n_resamples: int = 1_000, seed: int = 0
) -> DataFrame:
    """Compute the mean of the integer ``change`` column per drug, with a 95% percentile bootstrap interval.

    Resampling rows with replacement is equivalent to drawing multinomial counts for their distinct values. A
    task therefore only needs one drug's histogram, regardless of the row count.
    """

    def compute_interval(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("change")
        values = histogram["change"].to_numpy(float)
        counts = histogram["count"].to_numpy()
        drug = histogram["druggrp"].iloc[0]
        total = counts.sum()
        rng = np.random.default_rng([seed, *drug.encode()])
        means = [
            rng.multinomial(total, counts / total) @ values / total
            for _ in range(n_resamples)
        ]
        return pd.DataFrame(
            [
                (
                    drug,
                    total,
                    counts @ values / total,
                    *np.quantile(means, [0.025, 0.975]),
                )
            ]
        )

    histograms = (
        changes.where("change IS NOT NULL").groupBy("druggrp", "change").count()
    )
    schema = "druggrp string, n_changes bigint, mean_change double, ci_low double, ci_high double"
    return histograms.groupBy("druggrp").applyInPandas(compute_interval, schema)
