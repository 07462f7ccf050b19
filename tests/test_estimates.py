"""Tests that check sketch, sampling and bootstrap estimates against exact values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from firstdose.reports import estimates, queries, sql
from firstdose.streaming.sql import BASELINE_ANCHORS
from tests.support import assert_tables_equal, run_sql_to_pandas


def test_approx_patient_counts_are_within_tolerance(spark, tables):
    merged = (
        queries.approx_patient_counts(spark, tables)
        .toPandas()
        .merge(run_sql_to_pandas(sql.EXACT_PATIENT_COUNTS, tables), "outer")
    )
    assert (
        (merged.approx_patients - merged.n_patients).abs() <= 0.03 * merged.n_patients
    ).all()


def test_approx_cohort_overlap_is_within_tolerance(spark, tables):
    merged = (
        queries.approx_cohort_overlap(spark, tables)
        .toPandas()
        .merge(run_sql_to_pandas(sql.EXACT_OVERLAP, tables), "outer")
    )
    assert (
        (merged.approx_either - merged.n_either).abs() <= 0.03 * merged.n_either
    ).all()
    assert ((merged.approx_both - merged.n_both).abs() <= 0.03 * merged.n_either).all()


def test_sketches_stay_accurate_at_high_cardinality(spark):
    exposures_df = spark.range(600_000).selectExpr(
        "id % 500000 AS id",
        "if(id < 300000, 'a', 'B ') AS generic_key",
        "1 AS init_generic",
        "250 AS drug_category",
        "DATE'2020-01-01' AS generic_start_date",
    )
    grand_total = (
        estimates.estimate_patient_counts(exposures_df)
        .where("drug IS NULL AND start_year IS NULL")
        .first()
    )
    (overlap,) = estimates.estimate_cohort_overlap(exposures_df, [250]).collect()
    assert (
        grand_total.approx_patients,
        overlap.approx_either,
        overlap.approx_both,
    ) == pytest.approx((500_000, 500_000, 100_000), abs=15_000)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    days_by_drug = (
        run_sql_to_pandas(f"FROM ({sql.TIME_ON_DRUG}) WHERE stopped", tables)
        .groupby("druggrp")
        .days
    )
    actual_rows = queries.approx_days_to_stop(spark, tables).collect()
    assert {
        row.druggrp: row.n_stops for row in actual_rows
    } == days_by_drug.size().to_dict()
    for row in actual_rows:
        values = days_by_drug.get_group(row.druggrp)
        for percentile in (25, 50, 75, 90):
            estimate = row[f"p{percentile}"]
            assert (values == estimate).any()
            assert (
                (values < estimate).mean() - 0.01
                <= percentile / 100
                <= (values <= estimate).mean() + 0.01
            )


def test_review_sample_draws_initiators_without_replacement(spark, tables):
    initiators = run_sql_to_pandas(BASELINE_ANCHORS, tables)
    sample = queries.review_sample(spark, tables).toPandas()
    stratum_sizes = initiators.groupby("druggrp").size()
    assert (
        len(sample.drop_duplicates(["id", "druggrp"]).merge(initiators))
        == len(sample)
        == stratum_sizes.clip(upper=25).sum()
    )
    for drug, rows in sample.groupby("druggrp"):
        assert sorted(rows.draw_no) == list(range(1, min(stratum_sizes[drug], 25) + 1))
        assert set(rows.n_initiators) == {stratum_sizes[drug]}
        assert rows.weight.sum() == pytest.approx(stratum_sizes[drug])


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    initiators_df = spark.range(40_000).selectExpr(
        "id % 1000 AS id", "string(id DIV 1000) AS druggrp", "current_date AS init_date"
    )
    sample_df = estimates.sample_per_drug(initiators_df).drop("init_date")
    assert_tables_equal(
        estimates.sample_per_drug(initiators_df.orderBy(desc("id"))).drop("init_date"),
        sample_df,
    )
    assert (
        estimates.sample_per_drug(initiators_df, seed=1)
        .join(sample_df, ["id", "druggrp"])
        .count()
        < 60
    )
    assert np.histogram(sample_df.toPandas().id, bins=4, range=(0, 1000))[
        0
    ] == pytest.approx([250] * 4, abs=50)


def test_bootstrap_intervals_match_normal_approximation(spark, tables):
    changes_sql = f"SELECT druggrp, pt_global - base_pt_global AS change FROM ({sql.FOLLOWUP_MEASURES}) WHERE fu_grp = 6"
    exact_stats = (
        run_sql_to_pandas(changes_sql, tables)
        .dropna()
        .groupby("druggrp")
        .change.agg(["size", "mean", "sem", "min", "max"])
    )
    merged = pd.concat(
        [
            exact_stats,
            queries.bootstrap_change_interval(spark, tables)
            .toPandas()
            .set_index("druggrp"),
        ],
        axis=1,
    )
    assert (merged.n_changes == merged["size"]).all()
    assert np.allclose(merged.mean_change, merged["mean"])
    assert (
        (merged["min"] <= merged.ci_low)
        & (merged.ci_low <= merged.ci_high)
        & (merged.ci_high <= merged["max"])
    ).all()
    large_groups = merged[merged.n_changes >= 100]
    for bound, sign in (("ci_low", -1), ("ci_high", 1)):
        assert (
            (
                large_groups[bound]
                - large_groups["mean"]
                - sign * 1.96 * large_groups["sem"]
            ).abs()
            <= 0.5 * large_groups["sem"]
        ).all()


def test_bootstrap_does_not_depend_on_row_order(spark):
    changes_df = spark.range(500).selectExpr("'a' AS druggrp", "id * id % 17 AS change")
    assert_tables_equal(
        estimates.bootstrap_means(changes_df),
        estimates.bootstrap_means(changes_df.orderBy(desc("change"))),
    )
