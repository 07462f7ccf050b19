"""Predict a patient's next drug from their treatment history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
)

from firstdose.models.fitting import fold
from firstdose.operators.joins import lookup
from firstdose.operators.ranking import with_group_rank
from firstdose.operators.scans import Scan
from firstdose.sources.store import publish
from firstdose.sources.workspace import is_broadcastable, materialize

PREDICTION_COLUMNS = ("guess_1", "guess_2", "guess_3")


def count_transitions(lines: DataFrame) -> DataFrame:
    """Build the model: the transition count for each pair of drugs, and the total transitions into each drug."""
    counts = (
        lines.where("line_no > 1")
        .groupBy("previous_drug", "drug")
        .agg(count("*").alias("n_after_previous"))
    )
    return counts.withColumn(
        "n_after_any", F.sum("n_after_previous").over(Window.partitionBy("drug"))
    )


def _transition_candidates(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Return the top successors of each line's previous drug, excluding drugs the patient took on an earlier line."""
    negated_counts = model.selectExpr(
        "previous_drug",
        "-n_after_previous AS rarity",
        "-n_after_any AS any_rarity",
        "drug",
    )
    ranked = materialize(
        with_group_rank(
            negated_counts, ["previous_drug"], ["rarity", "any_rarity", "drug"]
        )
    )
    lookup_join = partial(lookup, spread_by=col("id"), small=is_broadcastable(ranked))
    target_lines = lines.where("line_no > 1").select("id", "line_no", "previous_drug")
    target_lines = lookup_join(
        target_lines,
        ranked.where("place = 0").select("previous_drug", "group_size"),
        "previous_drug",
    )
    n_candidates = least(col("line_no") - 1 + len(PREDICTION_COLUMNS), "group_size")
    ranks = target_lines.withColumn(
        "place", explode(sequence(lit(0), n_candidates - 1))
    )
    join_key = struct("previous_drug", "place").alias("slot")
    candidates = lookup_join(
        ranks.select("id", "line_no", "place", join_key),
        ranked.select(join_key, "drug"),
        "slot",
    )
    return (
        _with_candidate_line_no(candidates, lines)
        .where("coalesce(own_line >= line_no, true)")
        .drop("slot", "own_line")
    )


def _popularity_candidates(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Return the three most common drugs the patient has not tried before each line, using one ``Scan`` per patient.

    A drug is eligible up to and including the line on which the patient takes it. It enters the top three once
    fewer than three more common drugs remain eligible, so each drug covers one contiguous range of lines.
    """
    ranked = with_group_rank(
        model.selectExpr("drug", "-n_after_any AS rarity").distinct(),
        [],
        ["rarity", "drug"],
    )
    patients = (
        lines.groupBy("id").agg(F.max("line_no").alias("n_lines")).where("n_lines > 1")
    )
    ranks = patients.withColumn(
        "place", explode(expr(f"sequence(0L, n_lines + {len(PREDICTION_COLUMNS) - 2})"))
    )
    candidates = lookup(
        ranks, materialize(ranked.select("place", "drug")), "place", col("id")
    )
    candidates = _with_candidate_line_no(candidates, lines).withColumn(
        "until", coalesce("own_line", "n_lines")
    )
    scan = Scan.of(
        candidates.withColumn("outranked_until", col("n_lines")),
        ["place"],
        sized_like=lines,
    )
    outranked_until = coalesce("outranked_until", lit(1))
    for _ in PREDICTION_COLUMNS:
        scan = scan.with_earlier(
            outranked_until=(F.max, least("until", outranked_until))
        )
    line_no = explode(sequence(outranked_until + 1, "until")).alias("line_no")
    return (
        scan.rows()
        .where(outranked_until < col("until"))
        .select("id", line_no, "place", "drug")
    )


def _with_candidate_line_no(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    return candidates.join(
        lines.selectExpr("id", "drug", "line_no AS own_line"), ["id", "drug"], "left"
    )


def with_predictions(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add the three most likely drugs to each line after the first, excluding those the patient has already tried.

    Observed successors of the previous drug rank first. Overall popularity breaks ties and serves as a fallback,
    so a rare or unseen previous drug still gets predictions.
    """
    successors = _transition_candidates(lines, model).withColumn("fills_up", lit(False))
    candidates = successors.unionByName(
        _popularity_candidates(lines, model).withColumn("fills_up", lit(True))
    )
    ranked_drugs = array_distinct(
        sort_array(collect_list(struct("fills_up", "place", "drug")))["drug"]
    )
    prediction_exprs = (
        get(ranked_drugs, i).alias(name) for i, name in enumerate(PREDICTION_COLUMNS)
    )
    join_keys = ["id", "line_no"]
    predictions = lines.where("line_no > 1").join(
        candidates.groupBy(*join_keys).agg(*prediction_exprs), join_keys, "left"
    )
    return predictions.select(*lines.columns, *PREDICTION_COLUMNS)


def train_and_predict(lines: DataFrame, folder: str) -> DataFrame:
    """Fit the model on the training patients' lines of therapy and predict for all patients.

    Writes the model to ``<folder>/model`` and the held-out patients' hit rate to ``<folder>/test_hit_rate``.
    """
    lines = materialize(
        lines.select("id", "line_no", fold().alias("fold"), "previous_drug", "drug")
    )
    model = publish(count_transitions(lines.where("fold = 'train'")), f"{folder}/model")
    predictions = materialize(with_predictions(lines, model))
    hit_rate = try_divide(
        count_if(col("drug").isin(*map(col, PREDICTION_COLUMNS))), count("*")
    )
    test_metrics = predictions.where("fold = 'test'").agg(
        count("*").alias("n_rows"), hit_rate.alias("hit_rate")
    )
    publish(test_metrics, f"{folder}/test_hit_rate")
    return predictions
