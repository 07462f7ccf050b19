"""Predict discontinuation within a year from initiators' baseline covariates."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from firstdose.functions.names import clean_name
from firstdose.functions.scores import SCALE_MAXIMUMS
from firstdose.models.fitting import fold
from firstdose.sources.store import publish
from firstdose.sources.workspace import materialize, create_small_dataframe

# L2 penalty that shrinks rare drugs toward the mean; its effect weakens as the training set grows.
_RIDGE = 10.0
_NUM_HASH_FEATURES = 2**12
_MIN_RISK = 1e-6


def _with_features(covariates: DataFrame) -> DataFrame:
    """Scale the numeric features to about [-1, 1] and hash all features into a vector.

    Feature hashing needs no fitted vocabulary, so unseen drugs need no special handling. It also encodes missing
    values as 0, the midpoint of the scale.
    """
    ranges = {name: (0, hi) for name, hi in SCALE_MAXIMUMS.items()} | {
        "age": (18, 100),
        "n_prior_drugs": (0, 4),
    }
    features = {
        f"_{name}": expr(
            f"nvl2({name}, 2 * (least(greatest({name}, {lo}), {hi}) - {lo}) / {hi - lo} - 1, NULL)"
        )
        for name, (lo, hi) in ranges.items()
    }
    features |= {"_drug": clean_name("druggrp"), "_sex": col("sex")}
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(covariates.withColumns(features)).drop(*features)


def with_risk(covariates: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted ``risk`` of early discontinuation to baseline covariates from any data cut."""
    probability = vector_to_array(col("probability"))[1]
    risk = least(greatest(probability, lit(_MIN_RISK)), lit(1 - _MIN_RISK))
    return model.transform(_with_features(covariates)).select(
        *covariates.columns, risk.alias("risk")
    )


def load_model(output_dir: str) -> LogisticRegressionModel:
    """Load the model saved by ``train_and_score`` for use in ``with_risk``."""
    return LogisticRegressionModel.load(f"{output_dir}/model")


def risk_metrics(scored: DataFrame) -> DataFrame:
    """Return one row of calibration and discrimination metrics. ROC AUC is null unless both classes are present."""
    n_rows, stop_rate, *calibration = scored.selectExpr(
        "count(*)",
        "avg(stopped_early)",
        "avg(risk)",
        "avg(pow(risk - stopped_early, 2))",
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="stopped_early"
    )
    auc = evaluator.evaluate(scored) if n_rows and 0 < stop_rate < 1 else None
    schema = "n_rows bigint, stop_share double, mean_risk double, brier_score double, area_under_roc double"
    return create_small_dataframe(
        scored.sparkSession, [(n_rows, stop_rate, *calibration, auc)], schema
    )


def train_and_score(
    initiators: DataFrame, output_dir: str, horizon_days: int = 365
) -> DataFrame:
    """Fit a ridge logistic regression on the training set and score every initiator with a known outcome.

    ``initiators`` must have covariates, ``days`` and ``stopped``; those censored within the horizon have no label.
    The model is saved to ``<output_dir>/model``, which must not exist, and test set metrics are written to
    ``<output_dir>/test_metrics``. If the training set is empty, no model is saved and every risk is 0.5.
    """
    label = when(col("days") > horizon_days, 0).when(col("stopped"), 1)
    labelled = materialize(
        initiators.withColumns({"fold": fold(), "stopped_early": label}).where(
            label.isNotNull()
        )
    )
    train_set = labelled.where("fold = 'train'")
    if n_train := train_set.count():
        reg_param = _RIDGE / n_train
        estimator = LogisticRegression(
            labelCol="stopped_early",
            regParam=reg_param,
            standardization=False,
            tol=1e-5,
        )
        estimator.fit(_with_features(train_set)).save(f"{output_dir}/model")
        # Reload the model: a freshly fitted one references the session through its training summary, and the session
        # cannot be serialized to tasks once it has observed metrics.
        scored = with_risk(labelled, load_model(output_dir))
    else:
        scored = labelled.withColumn("risk", lit(0.5))
    publish(risk_metrics(scored.where("fold = 'test'")), f"{output_dir}/test_metrics")
    return scored.select("id", "druggrp", "fold", "stopped_early", "risk")
