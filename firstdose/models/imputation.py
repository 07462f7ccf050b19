"""Response rates that do not count a missing measure as a failure: multiple imputation with Rubin's rules.

The seven measures at baseline and at a follow-up visit are assumed to be jointly normal and missing at random.
Each drug has its own model per time point, so imputation preserves differences between drugs. Each model shrinks
towards the pooled model of all drugs, more strongly when it has fewer visits. The models are fitted to cross-product
sums, so fitting takes a single pass over the rows, and they stay in a DataFrame to scale to any number of drugs.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_samp,
    xxhash64,
)

from firstdose.functions.names import clean_name
from firstdose.functions.scores import RESPONSES, SCALE_MAXIMUMS, with_responses
from firstdose.models.fitting import Z_95, cross_products, product_terms
from firstdose.models.normal import (
    SufficientStats,
    Normal,
    to_symmetric_matrix,
    draw_missing,
    unpack_patterns,
)
from firstdose.operators.joins import find_hot_keys, salt_join_inputs
from firstdose.sources.workspace import collect_bounded, materialize, ship_package

_SCALE_MAXIMA = {
    prefix + name: maximum
    for prefix in ("base_", "")
    for name, maximum in SCALE_MAXIMUMS.items()
}
_VALUE_COLUMNS = list(_SCALE_MAXIMA)
_N_VALUES = len(_VALUE_COLUMNS)
_PARAMETERS_SCHEMA = "mean array<double>, covariance array<double>"


def _build_sufficient_stats(
    sums: pd.DataFrame, prior: Normal, prior_rows: int
) -> SufficientStats:
    """Build sufficient statistics from ``pattern`` and ``products`` rows, rescaling each measure to [-2, 2]."""
    sums = sums.sort_values("pattern")
    scaling = np.diag([1, *(4 / maximum for maximum in _SCALE_MAXIMA.values())])
    scaling[0, 1:] = -2
    products = (
        scaling.T
        @ np.array([to_symmetric_matrix(triangle) for triangle in sums["products"]])
        @ scaling
    )
    return SufficientStats(
        unpack_patterns(sums["pattern"].to_numpy(), _N_VALUES),
        products,
        prior,
        prior_rows,
    )


def _fit_pooled_models(sums: DataFrame) -> dict[int, Normal]:
    def fit(pattern_sums: pd.DataFrame) -> pd.DataFrame:
        model, _ = _build_sufficient_stats(
            pattern_sums, Normal(np.zeros(_N_VALUES), np.eye(_N_VALUES)), prior_rows=1
        ).fit()
        return pd.DataFrame(
            [(pattern_sums["fu_grp"].iloc[0], model.mean, model.covariance.ravel())]
        )

    totals_sql = ", ".join(
        f"sum(products[{i}])" for i in range(len(product_terms(_VALUE_COLUMNS)))
    )
    pattern_sums = sums.groupBy("fu_grp", "pattern").agg(
        expr(f"array({totals_sql}) AS products")
    )
    fits = collect_bounded(
        pattern_sums.groupBy("fu_grp").applyInPandas(
            fit, f"fu_grp int, {_PARAMETERS_SCHEMA}"
        ),
        "the time points",
    )
    return {
        row.fu_grp: Normal(
            np.array(row.mean), np.reshape(row.covariance, (_N_VALUES, _N_VALUES))
        )
        for row in fits
    }


def _draw_model_parameters(visits: DataFrame, imputations: int, seed: int) -> DataFrame:
    """Draw one set of parameters per imputation for each ``model``, clamping out-of-range values to their scale.

    The sums are over integers, so they do not depend on the order in which rows are aggregated.
    """
    clamped = {
        name: expr(f"least(greatest({name}, 0), {maximum})")
        for name, maximum in _SCALE_MAXIMA.items()
    }
    sums = visits.withColumns(clamped).groupBy("model", "fu_grp", "pattern")
    sums = materialize(sums.agg(cross_products(_VALUE_COLUMNS).alias("products")))
    priors = _fit_pooled_models(sums)

    def draw(pattern_sums: pd.DataFrame) -> pd.DataFrame:
        model_key, fu_grp = pattern_sums.iloc[0][["model", "fu_grp"]]
        rng = np.random.default_rng([seed, crc32(model_key.encode())])
        models = _build_sufficient_stats(
            pattern_sums, priors[fu_grp], prior_rows=_N_VALUES
        ).draw(imputations, rng)
        return pd.DataFrame(
            [(model_key, models.mean.ravel(), models.covariance.ravel())]
        )

    # The sums are small but expensive to process, so set the partition count to stop Spark from coalescing them.
    repartitioned = sums.repartition(
        int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions")), "model"
    )
    return materialize(
        repartitioned.groupBy("model").applyInPandas(
            draw, f"model string, {_PARAMETERS_SCHEMA}"
        )
    )


def impute(visits: DataFrame, imputations: int = 10, seed: int = 0) -> DataFrame:
    """Return each ``followup_measures`` row once per ``imputation``, with missing measures imputed within their scales.

    Observed values are unchanged. Spelling variants of a drug share a model. The draws depend only on the seed and
    the rows, not on partitioning or task retries.
    """
    ship_package(visits.sparkSession)
    visits = materialize(visits).withColumns(
        {
            "model": concat_ws(" ", "fu_grp", clean_name("druggrp")),
            "pattern": expr(
                " + ".join(
                    f"if({name} IS NULL, {1 << bit}, 0)"
                    for bit, name in enumerate(_VALUE_COLUMNS)
                )
            ),
            "row_seed": xxhash64(lit(seed), "id", "druggrp", "fu_grp"),
        }
    )
    maxima = np.array(list(_SCALE_MAXIMA.values()))
    key_columns = ["id", "druggrp", "fu_grp"]

    def impute_group(rows: pd.DataFrame, params: pd.DataFrame) -> pd.DataFrame:
        models = Normal(
            params["mean"][0].reshape(-1, _N_VALUES),
            params["covariance"][0].reshape(-1, _N_VALUES, _N_VALUES),
        )
        observed = rows[_VALUE_COLUMNS].to_numpy(float)
        seeds = rows["row_seed"].to_numpy()
        scaled = np.nan_to_num(4 * observed / maxima - 2).clip(-2, 2)
        filled = np.empty((imputations, *observed.shape))
        for pattern, indices in rows.groupby("pattern").indices.items():
            filled[:, indices] = draw_missing(
                scaled[indices], pattern, models, seeds[indices]
            )
        values = np.where(
            np.isnan(observed),
            np.clip(np.rint((filled + 2) * maxima / 4), 0, maxima),
            observed,
        )
        return pd.concat(
            rows[key_columns].assign(
                imputed=True,
                imputation=i,
                **dict(zip(_VALUE_COLUMNS, completed.T, strict=True)),
            )
            for i, completed in enumerate(values.astype("int32"), 1)
        )

    imputation_no = explode(sequence(lit(1), lit(imputations))).alias("imputation")
    complete = visits.where("pattern = 0").select(
        *key_columns, lit(False).alias("imputed"), imputation_no, *_VALUE_COLUMNS
    )
    incomplete = visits.where("pattern != 0")
    models = _draw_model_parameters(visits, imputations, seed)
    salted_inputs = salt_join_inputs(
        incomplete, models, "model", find_hot_keys(incomplete, "model"), col("row_seed")
    )
    rows, params = (df.groupBy("model", "_slice") for df in salted_inputs)
    return complete.union(
        rows.cogroup(params).applyInPandas(impute_group, complete.schema)
    )


def _wilson_interval(rate: Column, n_rows: Column) -> dict[str, Column]:
    """Return the 95% Wilson interval, which does not collapse at the rates of 0 and 1 common in small groups."""
    correction = Z_95**2 / n_rows
    centre = rate + correction / 2
    margin = sqrt(correction * (rate * (1 - rate) + correction / 4))
    return {
        "ci_low": greatest((centre - margin) / (1 + correction), lit(0.0)),
        "ci_high": least((centre + margin) / (1 + correction), lit(1.0)),
    }


def pool_response_rates(imputed: DataFrame) -> DataFrame:
    """Return the pooled rate, standard error and confidence interval per drug, time point and response criterion.

    By Rubin's rules, the total variance is the between-imputation variance plus the mean within-imputation binomial
    variance. ``missing_information`` is the between-imputation share, which reduces the interval's effective sample size.
    """
    scored = with_responses(imputed)
    rates = scored.groupBy("druggrp", "fu_grp", "imputation").agg(
        count("*").alias("n_visits"),
        count_if("imputed").alias("n_imputed"),
        *(avg(name).alias(name) for name in RESPONSES),
    )
    id_columns = ["druggrp", "fu_grp", "n_visits", "n_imputed"]
    rate = col("rate")
    between_variance = (1 + 1 / count("*")) * var_samp(rate)
    total_variance = avg(rate * (1 - rate) / col("n_visits")) + between_variance
    n_effective = greatest(col("n_visits") * (1 - col("missing_information")), lit(1))
    return (
        rates.unpivot(id_columns, list(RESPONSES), "criterion", "rate")
        .groupBy("druggrp", "fu_grp", "criterion", "n_visits", "n_imputed")
        .agg(
            avg(rate).alias("response_rate"),
            sqrt(total_variance).alias("std_error"),
            coalesce(try_divide(between_variance, total_variance), lit(0.0)).alias(
                "missing_information"
            ),
        )
        .withColumns(_wilson_interval(col("response_rate"), n_effective))
    )
