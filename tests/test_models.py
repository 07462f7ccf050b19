"""Test the models against row-level reference implementations and held-out patients."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit

from firstdose import StoredTable
from firstdose.functions.scores import SCALE_MAXIMUMS
from firstdose.layout import MEASURES
from firstdose.models import (
    activity,
    clusters,
    early_stop,
    imputation,
    nested,
    next_drug,
    propensity,
    queries,
)
from firstdose.models.fitting import maximise
from firstdose.models.normal import SufficientStats, Normal
from firstdose.plans.sql import ALL_DRUGS_TABLE_A, BASELINE_COVARIATES, with_measures
from firstdose.reports.sql import (
    FOLLOWUP_MEASURES,
    RESPONSES,
    THERAPY_LINES,
    TIME_ON_DRUG,
)
from firstdose.sources.workspace import create_small_dataframe
from tests.support import (
    assert_tables_equal,
    run_sql,
    run_sql_to_pandas,
    to_sorted_tuples,
)

TIMES_AND_COVARIATES = f"""
SELECT c.*, days, stopped FROM ({BASELINE_COVARIATES}) c JOIN ({TIME_ON_DRUG}) USING (id, druggrp)
"""
ARMS = f"""
SELECT id, (druggrp = 'zelvoratinib')::INT AS treated, age / 10 AS age, if(sex = 'F', 1, 0) AS female,
    pt_global / 10 AS pt_global, n_prior_drugs, year(init_date) - 2020 AS init_year
FROM ({BASELINE_COVARIATES}) c WHERE druggrp IN ('zelvoratinib', 'altrevomab')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY init_date, druggrp DESC) = 1 AND c.age + c.pt_global IS NOT NULL
ORDER BY id
"""


def stored(spark, path) -> pd.DataFrame:
    return StoredTable(spark, str(path)).read().toPandas()


def area_under_roc(score: pd.Series, outcome: pd.Series) -> float:
    pairwise_diffs = np.subtract.outer(
        score[outcome == 1].to_numpy(), score[outcome == 0].to_numpy()
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_newton_recovers_from_overshooting():
    def objective(x: np.ndarray):
        root = np.sqrt(1 + (x - 5) ** 2)
        return -root[0], (5 - x) / root, np.diag(root**-3)

    assert maximise(objective, np.zeros(1)) == pytest.approx([5])


def test_cell_level_raking_matches_patient_level_raking(spark, tables):
    has_followup = "EXISTS (FROM visits_a v WHERE v.id = c.id AND visitdate - init_date BETWEEN 274 AND 457)"
    cohort = run_sql_to_pandas(
        f"SELECT *, {has_followup} AS seen FROM ({BASELINE_COVARIATES}) c ORDER BY id, druggrp",
        tables,
    )
    margins = [
        cohort.sex,
        (cohort.age >= 50) * 1 + (cohort.age >= 65) - cohort.age.isna(),
        cohort.n_prior_drugs.clip(upper=2),
    ]
    weight = cohort.seen.astype(float)
    for margin in margins * 20:
        grouped = weight.groupby([cohort.druggrp, margin], dropna=False)
        weight = (weight * grouped.transform("size") / grouped.transform("sum")).fillna(
            0
        )
    result = to_sorted_tuples(queries.followup_raking_weights(spark, tables))
    assert [row[:2] for row in result] == list(
        zip(cohort.id[cohort.seen], cohort.druggrp[cohort.seen], strict=True)
    )
    assert [row[2] for row in result] == pytest.approx(
        list(weight[cohort.seen]), rel=1e-9
    )


def test_propensity_scores_match_ridge_logistic_regression(spark, tables):
    arms = run_sql_to_pandas(ARMS, tables)
    result = queries.propensity_weights(spark, tables).orderBy("id").toPandas()
    assert (
        result[["id", "treated"]].to_numpy().tolist()
        == arms[["id", "treated"]].to_numpy().tolist()
    )
    features = np.column_stack([np.ones(len(arms)), arms[list(propensity.INPUTS)]])
    ridge = np.diag([0, 1, 1, 1, 1, 1])
    coefficients = np.zeros(6)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        coefficients += np.linalg.pinv(hessian) @ (
            features.T @ (arms.treated - probs) - ridge @ coefficients
        )
    assert np.allclose(result.propensity, probs, rtol=1e-7)
    assert np.allclose(
        result.weight, 1 / np.where(arms.treated, probs, 1 - probs), rtol=1e-7
    )


def test_weighting_saves_coefficients_and_balances_arms(spark, larger_sample, tmp_path):
    arms = spark.createDataFrame(run_sql(ARMS, larger_sample))
    propensity.weight_arms(arms, str(tmp_path))
    assert list(stored(spark, tmp_path / "coefficients").term) == [
        "intercept",
        *propensity.INPUTS,
    ]
    imbalance = (
        stored(spark, tmp_path / "balance")
        .groupby("input")[["mean_before", "mean_after"]]
        .agg(np.ptp)
    )
    assert imbalance.mean_after.sum() < imbalance.mean_before.sum() / 3
    assert propensity.weight_arms(arms.where("treated = 1"), str(tmp_path)).isEmpty()


def assert_maximal_matching(patients: pd.DataFrame, caliper: float) -> None:
    stratum = ["n_prior_drugs", "init_year"]
    matched = patients.dropna(subset="partner_id")
    pairs = matched.merge(
        matched,
        left_on=["partner_id", "id", *stratum],
        right_on=["id", "partner_id", *stratum],
    )
    assert len(pairs) == len(matched)
    assert (
        (pairs.treated_x != pairs.treated_y)
        & ((pairs.propensity_x - pairs.propensity_y).abs() <= caliper)
    ).all()
    unmatched = patients[patients.partner_id.isna()]
    candidate_pairs = unmatched[unmatched.treated == 1].merge(
        unmatched[unmatched.treated == 0], on=stratum
    )
    assert (
        (candidate_pairs.propensity_x - candidate_pairs.propensity_y).abs() > caliper
    ).all()


def test_propensity_matching_is_maximal(spark, tables):
    result = queries.propensity_matching(spark, tables).toPandas()
    arms = run_sql_to_pandas(ARMS, tables)
    assert sorted(result.id) == list(arms.id)
    assert_maximal_matching(result.merge(arms), 0.02)


@pytest.mark.parametrize("seed", [1, 2])
def test_matching_across_bins_is_maximal_and_deterministic(spark, seed):
    rng, size = np.random.default_rng(seed), 3_000
    score = np.where(rng.random(size) < 1 / 3, 0.5, rng.random(size).round(3))
    treated = rng.random(size) < np.where(np.floor(score / 0.02) % 2 == 0, 0.9, 0.2)
    patients = pd.DataFrame(
        {"id": range(size), "treated": treated * 1, "propensity": score, "init_year": 0}
    )
    patients["n_prior_drugs"] = rng.geometric(0.5, size)
    matched = propensity.with_partners(spark.createDataFrame(patients), 0.02)
    assert_maximal_matching(matched.toPandas(), 0.02)
    assert_tables_equal(
        propensity.with_partners(
            spark.createDataFrame(patients[::-1]).repartition(3), 0.02
        ),
        matched,
    )


def test_hazard_ratios_solve_penalised_score_equations(spark, tables):
    rows = run_sql_to_pandas(TIMES_AND_COVARIATES, tables).dropna(
        subset=["age", "pt_global"]
    )
    result = queries.stop_hazard_model(spark, tables).toPandas()
    assert list(result.term) == ["age", "female", "pt_global", "n_prior_drugs"]
    assert set(zip(result.n_initiators, result.n_stops, strict=True)) == {
        (len(rows), rows.stopped.sum())
    }
    features = np.column_stack(
        [rows.age / 10, rows.sex == "F", rows.pt_global / 10, rows.n_prior_drugs]
    )
    coefficients = np.log(result.hazard_ratio.to_numpy())
    score = -coefficients
    risk = np.exp(features @ coefficients)
    for event_idx in np.flatnonzero(rows.stopped):
        at_risk = (rows.druggrp == rows.druggrp.iloc[event_idx]) & (
            rows.days >= rows.days.iloc[event_idx]
        )
        score += features[event_idx] - np.average(
            features, axis=0, weights=risk * at_risk
        )
    assert score == pytest.approx(np.zeros(4), abs=1e-6)


def test_early_stop_model_scores_all_initiators_with_known_outcome(spark, tables):
    result = queries.early_stop_model(spark, tables)
    expected_sql = f"""SELECT id, druggrp, if(id % 5 = 0, 'test', 'train') AS fold, (days <= 365)::INT AS stopped_early
    FROM ({TIME_ON_DRUG}) WHERE stopped OR days > 365"""
    assert_tables_equal(
        result.where("risk > 0 AND risk < 1").drop("risk"),
        run_sql(expected_sql, tables),
    )


def test_saved_risk_model_outperforms_pt_global_on_test_set(
    spark, larger_sample, tmp_path
):
    initiators = spark.createDataFrame(run_sql(TIMES_AND_COVARIATES, larger_sample))
    scored = early_stop.train_and_score(initiators, str(tmp_path))
    test_set = (
        scored.join(initiators, ["id", "druggrp"]).where("fold = 'test'").toPandas()
    )
    auc = area_under_roc(test_set.risk, test_set.stopped_early)
    assert auc > area_under_roc(test_set.pt_global.fillna(50), test_set.stopped_early)
    assert test_set.risk.mean() == pytest.approx(test_set.stopped_early.mean(), abs=0.1)
    assert stored(spark, tmp_path / "test_metrics").area_under_roc[0] == pytest.approx(
        auc, abs=1e-3
    )

    model = early_stop.load_model(str(tmp_path))
    rescored = early_stop.with_risk(
        initiators.join(scored.drop("risk"), ["id", "druggrp"]), model
    )
    assert_tables_equal(rescored.select(*scored.columns), scored)
    overrides = {name: lit(None).cast(dtype) for name, dtype in initiators.dtypes} | {
        "druggrp": lit("unseen")
    }
    assert (
        0
        < early_stop.with_risk(initiators.withColumns(overrides), model).first().risk
        < 1
    )


def test_risk_scoring_works_in_session_with_observed_metrics(spark, sample):
    session = spark.newSession()
    observation = Observation()
    session.range(1).observe(observation, count("*").alias("n")).collect()
    assert observation.get == {"n": 1}
    risks = queries.early_stop_model(session, sample).toArrow()["risk"].to_pylist()
    assert risks and all(0 < risk < 1 for risk in risks)


def test_next_drug_predictions_exclude_prior_drugs_and_match_frequency_baseline_hit_rate(
    spark, tables
):
    lines = run_sql_to_pandas(f"FROM ({THERAPY_LINES}) ORDER BY id, line_no", tables)
    history = lines.groupby("id").drug.agg(list)
    train_set = lines[(lines.line_no > 1) & (lines.id % 5 != 0)]
    transition_counts = defaultdict(
        Counter,
        {
            drug: Counter(sorted(rows.drug))
            for drug, rows in train_set.groupby("previous_drug")
        },
    )
    result = queries.next_drug_model(spark, tables).collect()
    assert len(result) == (lines.line_no > 1).sum()
    hit_diffs = []
    for row in result:
        prior_drugs = set(history[row.id][: row.line_no - 1])
        predictions = [
            row[name] for name in next_drug.PREDICTION_COLUMNS if row[name] is not None
        ]
        assert (
            len(set(predictions) & set(train_set.drug) - prior_drugs)
            == len(predictions)
            == min(3, len(set(train_set.drug) - prior_drugs))
        )
        baseline = [
            drug
            for drug, _ in transition_counts[row.previous_drug].most_common()
            if drug not in prior_drugs
        ][:3]
        hit_diffs += [(row.drug in predictions) - (row.drug in baseline)] * (
            row.fold == "test"
        )
    assert len(hit_diffs) < 200 or np.mean(hit_diffs) > -0.03


def test_saved_transitions_reproduce_predictions(spark, awkward, tmp_path):
    lines = spark.createDataFrame(run_sql(THERAPY_LINES, awkward))
    expected = next_drug.train_and_predict(lines, str(tmp_path))
    result = next_drug.with_predictions(
        lines, StoredTable(spark, str(tmp_path / "model")).read()
    )
    assert_tables_equal(
        result.select("id", "line_no", *next_drug.PREDICTION_COLUMNS),
        expected.select("id", "line_no", *next_drug.PREDICTION_COLUMNS),
    )
    assert (
        stored(spark, tmp_path / "test_hit_rate").n_rows[0]
        == expected.where("fold = 'test'").count()
    )


def test_clusters_are_ordered_and_have_lower_inertia_than_quartiles(
    spark, larger_sample
):
    result = queries.response_clusters(spark, larger_sample)
    trajectories_sql = f"""SELECT id, druggrp, base_pt_global AS score_0, max(pt_global) FILTER (fu_grp = 6) AS score_6,
    max(pt_global) FILTER (fu_grp = 12) AS score_12 FROM ({FOLLOWUP_MEASURES}) GROUP BY ALL
    HAVING score_0 + score_6 + score_12 >= 0"""
    assert_tables_equal(
        result.drop("cluster_no"), run_sql(trajectories_sql, larger_sample)
    )
    rows = result.toPandas()
    scores = rows[list(clusters.SCORES)]
    centroids = scores.groupby(rows.cluster_no).mean()
    assert list(centroids.sort_values("score_12").index) == [1, 2, 3, 4]
    nearest_cluster = ((scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        2
    ).argmin(1) + 1
    assert (nearest_cluster == rows.cluster_no).mean() > 0.97

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scores - scores.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(rows.cluster_no) < compute_inertia(
        pd.qcut(scores.sum(axis=1).rank(method="first"), 4, labels=False)
    )


@pytest.mark.parametrize(
    "last_scores", [[], [7], [7, 7, 9], [0, 1, 2, 100], [0, 0, 1, 2, 3, 100]]
)
def test_cluster_count_is_capped_by_distinct_trajectories(spark, tmp_path, last_scores):
    trajectories = create_small_dataframe(
        spark,
        ((5, 5, score) for score in last_scores),
        "score_0 int, score_6 int, score_12 int",
    )
    labels = [
        row[-1]
        for row in to_sorted_tuples(
            clusters.cluster_trajectories(trajectories, str(tmp_path))
        )
    ]
    assert labels == sorted(labels)
    assert set(labels) == set(range(1, min(4, len(set(last_scores))) + 1))
    assert stored(spark, tmp_path / "groups").n_initiators.sum() == len(last_scores)


def test_pooled_rates_cover_all_visits_and_match_observed_rates_for_complete_data(
    spark, tables
):
    pooled = queries.followup_imputation(spark, tables).toPandas()
    observed = run_sql_to_pandas(
        f"SELECT druggrp, fu_grp, count(*) AS n_visits, avg(acr20) AS rate FROM ({RESPONSES}) GROUP BY ALL",
        tables,
    )
    joined = pooled[pooled.criterion == "acr20"].merge(observed)
    assert len(pooled) == 6 * len(joined) == 6 * len(observed)
    assert (pooled.response_rate.between(0, 1) & (pooled.std_error >= 0)).all()
    assert pooled.response_rate.between(
        pooled.ci_low - 1e-12, pooled.ci_high + 1e-12
    ).all()
    assert (pooled.ci_high - pooled.ci_low > 0).all()
    complete = joined[joined.n_imputed == 0]
    assert np.allclose(complete.response_rate, complete.rate)


def make_synthetic_measures(
    drug: np.ndarray, improvement: np.ndarray, rng: np.random.Generator
) -> pd.DataFrame:
    baseline = rng.normal(0.6, 0.08, len(drug))
    followup = baseline - rng.normal(improvement, 0.08)
    measures = pd.DataFrame(
        {"id": range(len(drug)), "druggrp": drug, "fu_grp": np.int32(6)}
    )
    for prefix, severity in (("base_", baseline), ("", followup)):
        for name, scale_max in SCALE_MAXIMUMS.items():
            measures[prefix + name] = pd.array(
                np.rint(scale_max * rng.normal(severity, 0.05).clip(0, 1)), "Int32"
            )
    return measures


def test_imputation_preserves_rates_of_small_high_response_groups(spark):
    rng = np.random.default_rng(2)
    sizes = {"strong 60": 60, "strong 499": 499, "strong 500": 500}
    drug = np.repeat(
        [*sizes, *(f"weak {n}" for n in range(70))], [*sizes.values(), *[100] * 70]
    )
    complete = make_synthetic_measures(
        drug, np.where(np.isin(drug, list(sizes)), 0.3, 0.05), rng
    )
    masked = complete.copy()
    masked.loc[rng.random(len(drug)) < 0.4, list(MEASURES)] = None
    masked.loc[masked.id.between(60, 99), ["druggrp", *MEASURES]] = [
        " Strong 499",
        *[None] * len(MEASURES),
    ]

    def compute_rates(visits: pd.DataFrame) -> pd.DataFrame:
        pooled = imputation.pool_response_rates(
            imputation.impute(spark.createDataFrame(visits))
        )
        return pooled.where("criterion = 'acr20'").toPandas().set_index("druggrp")

    expected = compute_rates(complete).response_rate
    result = compute_rates(masked)
    assert len(result) == 74 and expected["strong 60"] > 0.8 > 0.3 > expected["weak 0"]
    assert all(
        result.ci_low[name] < expected[name] < result.ci_high[name] for name in sizes
    )
    errors = (result.response_rate - expected).abs()
    assert (
        errors["strong 60"] < 0.1
        and max(errors["strong 499"], errors["strong 500"]) < 0.03
    )
    assert result.response_rate[" Strong 499"] > 0.8


def test_parameter_draw_variance_reflects_observed_sample_size():
    rows = np.column_stack(
        [np.ones(1000), np.random.default_rng(1).standard_normal((1000, 2))]
    )
    complete = rows[:100]
    incomplete = rows[100:] * [1, 1, 0]
    cross_products = np.array([complete.T @ complete, incomplete.T @ incomplete])
    stats = SufficientStats(
        np.array([[False, False], [False, True]]),
        cross_products,
        Normal(np.zeros(2), np.eye(2)),
        1,
    )
    draws = stats.draw(500, np.random.default_rng(2))
    assert draws.mean.std(axis=0) == pytest.approx(
        [1000**-0.5, complete[:, 2].std() * 100**-0.5], rel=0.15
    )
    with pytest.raises(ArithmeticError, match="no convergence"):
        stats.fit(max_iterations=3)


def test_clustering_and_variance_optimisation_raise_on_non_convergence(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    trajectories = create_small_dataframe(
        spark,
        ((5, 5, n * n) for n in range(20)),
        "score_0 int, score_6 int, score_12 int",
    )
    with pytest.raises(ArithmeticError, match="no convergence"):
        clusters.cluster_trajectories(trajectories, str(tmp_path))
    with pytest.raises(ArithmeticError, match="no convergence"):
        nested.optimise_variance_ratio(lambda ratio: -ratio)
    assert nested.optimise_variance_ratio(
        lambda ratio: (ratio - 4) ** 2
    ) == pytest.approx(4, rel=0.02)


def test_imputation_corrects_complete_case_bias(spark):
    rng, size = np.random.default_rng(5), 6_000
    drug = rng.choice(["strong", "weak", "rare"], size, p=[0.48, 0.48, 0.04])
    complete = make_synthetic_measures(drug, np.where(drug == "strong", 0.25, 0.1), rng)
    masked = complete.copy()
    for name in ("tender_joints", "md_global", "esr", "base_pt_pain"):
        masked.loc[
            rng.random(size) < np.where(complete.pt_global < 40, 0.7, 0.1), name
        ] = None

    def compute_rates(imputed) -> pd.DataFrame:
        pooled = imputation.pool_response_rates(imputed).toPandas()
        return pooled.set_index(["druggrp", "criterion"]).sort_index()

    imputed = imputation.impute(spark.createDataFrame(masked))
    expected = compute_rates(imputation.impute(spark.createDataFrame(complete)))
    result = compute_rates(imputed)
    assert (
        compute_rates(imputed.where("NOT imputed")).response_rate
        - expected.response_rate
    ).abs().max() > 0.1
    assert (result.response_rate - expected.response_rate).abs().max() < 0.02
    assert result.missing_information["strong", "acr50"] > 0.02

    single_imputation = (
        imputed.where("imputation = 3").orderBy("id").toPandas()[list(MEASURES)]
    )
    assert (single_imputation == masked[list(MEASURES)]).all(axis=None)
    assert_tables_equal(
        imputation.impute(spark.createDataFrame(masked[::-1]).repartition(3)), imputed
    )


def test_mixed_model_matches_dense_reml(spark):
    rng = np.random.default_rng(3)
    patient = np.repeat(np.arange(150), [120, *rng.integers(1, 5, 149)])
    site = rng.integers(0, 12, 150)[patient]
    drug = rng.integers(0, 3, 150)[patient]
    features = np.column_stack(
        [np.eye(3)[drug], rng.normal(size=len(patient)), rng.normal(size=150)[patient]]
    )
    outcome = (
        features @ [1, 0, 3, 2, -1]
        + rng.normal(0, 1.5, 12)[site]
        + rng.normal(0, 2, 150)[patient]
    )
    outcome += rng.normal(size=len(patient))
    rows = pd.DataFrame(features[:, 3:], columns=["b", "c"]).assign(
        y=outcome, id=patient, site_id=site, unused=0.0
    )
    rows["drug"] = rows["druggrp"] = drug.astype(str)
    fit = nested.fit_nested_intercepts(
        spark.createDataFrame(rows), ["b", "c", "unused"], "y"
    )

    def evaluate_dense_reml(
        std_devs: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        levels = (site, patient, np.arange(len(patient)))
        components = (
            sd**2 * np.equal.outer(level, level)
            for sd, level in zip(std_devs, levels, strict=True)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(sum(components))
        precision = eigenvectors / eigenvalues @ eigenvectors.T
        covariance = np.linalg.inv(features.T @ precision @ features)
        coefficients = covariance @ features.T @ precision @ outcome
        residuals = outcome - features @ coefficients
        deviance = (
            residuals @ precision @ residuals
            + np.log(eigenvalues).sum()
            - np.linalg.slogdet(covariance)[1]
        )
        return deviance, coefficients, covariance

    deviance, coefficients, covariance = evaluate_dense_reml(fit.deviations)
    effects = fit.drug_effects("0").orderBy("drug").toPandas()
    contrasts = np.eye(5)[:3] - np.eye(5)[0]
    assert [*effects.effect, *fit.coefficients[-3:]] == pytest.approx(
        [*coefficients, 0]
    )
    assert fit.covariance[-3:-1, -3:-1] == pytest.approx(covariance[3:, 3:])
    assert list(effects.effect_variance) == pytest.approx(np.diag(covariance)[:3])
    assert list(effects.difference_variance) == pytest.approx(
        np.diag(contrasts @ covariance @ contrasts.T)
    )
    assert all(
        evaluate_dense_reml(fit.deviations * (1 + sign * delta))[0] > deviance
        for delta in 0.02 * np.eye(3)
        for sign in (-1, 1)
    )


def test_drug_comparison_uses_all_scorable_visits(spark, tables):
    result = queries.followup_mixed_model(spark, tables).toPandas()
    activity_expr = (
        "({0}tender_joints + {0}swollen_joints + {0}pt_global / 10 + {0}md_global / 10)"
    )
    visits_sql = with_measures(
        f"FROM ({ALL_DRUGS_TABLE_A}) WHERE fu_days > 0 AND visitdate > base_visit"
    )
    changes = run_sql_to_pandas(
        f"SELECT {activity_expr.format('')} - {activity_expr.format('base_')} AS x FROM ({visits_sql})",
        tables,
    ).x
    assert result.n_visits.sum() == changes.count()
    assert result.n_visits @ result.mean_change == pytest.approx(changes.sum())
    assert (
        (result.ci_low < result.adjusted_change)
        & (result.adjusted_change < result.ci_high)
    ).all()
    assert (result.difference[result.drug == "altrevomab"] == 0).all()


def test_drug_comparison_removes_confounding_by_severity(spark):
    rng, size = np.random.default_rng(8), 1_200
    severity = rng.normal(25, 8, size)
    site = rng.integers(0, 40, size)
    on_new_drug = severity + rng.normal(0, 8, size) > 25
    patients = pd.DataFrame(
        {
            "id": range(size),
            "site_id": site,
            "base_activity": severity,
            "age": 50,
            "female": 1,
        }
    )
    patients["druggrp"] = np.where(
        on_new_drug, rng.choice(["new", " New"], size), "old"
    )
    patients["change"] = (
        2 * on_new_drug
        - severity / 2
        + rng.normal(0, 2, 40)[site]
        + rng.normal(0, 3, size)
    )
    visits = pd.concat(
        [patients.assign(half_year=period, n_prior_drugs=0) for period in range(3)]
    )
    visits["change"] += rng.normal(-visits.half_year, 4)
    result = (
        activity.compare_drugs(spark.createDataFrame(visits), "old")
        .toPandas()
        .set_index("drug")
    )
    assert result.mean_change["new"] < result.mean_change["old"]
    assert result.difference["new"] == pytest.approx(
        2, abs=3 * result.difference_std_error["new"]
    )
    assert list(
        result.loc["new", ["clinic_sd", "patient_sd", "residual_sd"]]
    ) == pytest.approx([2, 3, 4], abs=0.5)


def make_synthetic_changes(
    initiators: pd.DataFrame, rng: np.random.Generator
) -> pd.DataFrame:
    """Generate three visits per (``id``, ``druggrp``, ``change``) row, adding Gaussian noise to ``change``."""
    with_covariates = initiators.assign(
        site_id=initiators.id % 7, base_activity=20.0, age=50, female=1, n_prior_drugs=0
    )
    visits = pd.concat(
        [with_covariates.assign(half_year=period) for period in range(3)],
        ignore_index=True,
    )
    return visits.assign(change=visits.change + rng.normal(size=len(visits)))


def test_drug_comparison_handles_many_drugs_with_rare_comparator(spark):
    rng = np.random.default_rng(4)
    drug = np.repeat(np.arange(100), [2, 1, *rng.integers(3, 30, 98)])
    initiators = pd.DataFrame(
        {"id": range(len(drug)), "druggrp": [f"drug {n:02}" for n in drug]}
    )
    changes = spark.createDataFrame(
        make_synthetic_changes(initiators.assign(change=rng.normal(drug)), rng)
    )
    result = activity.compare_drugs(changes, "Drug 00").orderBy("drug").toPandas()
    assert list(result.drug) == sorted(set(initiators.druggrp))
    assert (
        (result.difference - np.arange(100)).abs() <= 4 * result.difference_std_error
    ).all()
    assert result.difference_std_error[1:].between(0.5, 2).all()
    with pytest.raises(ValueError, match="comparator 'absent'"):
        activity.compare_drugs(changes, "absent")


def test_duplicate_patients_across_drug_spellings_do_not_reduce_standard_error(spark):
    rng = np.random.default_rng(6)
    initiators = pd.DataFrame(
        {
            "id": range(600),
            "druggrp": ["once", "twice"] * 300,
            "change": rng.normal(0, 3, 600),
        }
    )
    visits = make_synthetic_changes(initiators, rng)
    visits = pd.concat(
        [visits, visits[visits.druggrp == "twice"].assign(druggrp="TWICE")]
    )
    unique, duplicated = (
        activity.compare_drugs(spark.createDataFrame(visits), "once")
        .orderBy("drug")
        .collect()
    )
    assert (
        duplicated.n_initiators == 2 * unique.n_initiators
        and duplicated.patient_correlation == pytest.approx(1)
    )
    assert duplicated.std_error == pytest.approx(unique.std_error, rel=0.01)


def test_weighted_outcomes_match_patient_level_reference(spark, tables):
    stops_sql = f"SELECT id, druggrp, fu_grp, cumstop FROM ({ALL_DRUGS_TABLE_A})"
    arms_sql = "(VALUES ('zelvoratinib', 1), ('altrevomab', 0)) a (druggrp, treated)"
    joined_sql = f"FROM ({RESPONSES}) JOIN ({stops_sql}) USING (id, druggrp, fu_grp) JOIN {arms_sql} USING (druggrp)"
    visits = (
        run_sql_to_pandas(joined_sql, tables)
        .assign(on_drug=1)
        .merge(queries.propensity_weights(spark, tables).toPandas())
    )
    result = queries.comparative_effectiveness(spark, tables).collect()
    assert len(result) == len({row[:2] for row in result}) == 28

    def summarise_arm(row, treated: int) -> tuple:
        arm_visits = visits[(visits.fu_grp == row.fu_grp) & (visits.treated == treated)]
        outcomes = arm_visits[row.outcome].where(arm_visits.cumstop == 0, 0).dropna()
        weights = (
            arm_visits.weight[outcomes.index] / arm_visits.weight[outcomes.index].sum()
        )
        rate = weights @ outcomes if len(outcomes) else np.nan
        return (
            len(outcomes),
            rate,
            ((weights * (outcomes - rate)) ** 2).sum(min_count=1),
        )

    for row in result:
        (n_treated, treated_rate, treated_var), (
            n_control,
            control_rate,
            control_var,
        ) = summarise_arm(row, 1), summarise_arm(row, 0)
        expected = [
            n_treated,
            n_control,
            treated_rate,
            control_rate,
            treated_rate - control_rate,
            np.sqrt(treated_var + control_var),
        ]
        assert np.array(row[2:], float) == pytest.approx(
            expected, nan_ok=True, abs=1e-9
        )
