"""Cluster initiators by the trajectory of their patient global score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, percentile, when

from firstdose.plans.cohort import Cohort
from firstdose.plans.measures import followup_measures
from firstdose.sources.store import publish
from firstdose.sources.workspace import materialize, create_small_dataframe

SCORES = ("score_0", "score_6", "score_12")

_MAX_PASSES = 1_000


def rating_trajectories(cohort: Cohort) -> DataFrame:
    """Return the patient global score at baseline, 6 and 12 months for initiators who have all three."""
    scores = (
        F.max(when(col("fu_grp") == month, col("pt_global"))).alias(f"score_{month}")
        for month in (6, 12)
    )
    visits = followup_measures(cohort, ["pt_global"]).where("fu_grp IN (6, 12)")
    return (
        visits.groupBy("id", "druggrp")
        .agg(F.max("base_pt_global").alias("score_0"), *scores)
        .dropna()
    )


def _nearest_centroid(centroids: dict[int, Sequence[float]]) -> Column:
    def distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - {value:.17e}, 2)"
            for name, value in zip(SCORES, centroid, strict=True)
        )

    candidates = (
        f"struct({distance_sql(centroid)} AS distance, {i} AS number)"
        for i, centroid in centroids.items()
    )
    return expr(f"array_min(array({', '.join(candidates)})).number")


def _summarise_clusters(
    points: DataFrame, assignment: Column, previous: Column
) -> list[Row]:
    """Collect each cluster's size, mean, count of rows unchanged from ``previous``, and a spare point for reseeding."""
    count = col("count")
    clusters = points.groupBy(assignment.alias("number")).agg(
        F.sum(count).alias("size"),
        expr(
            f"array({', '.join(f'sum(count * {name}) / sum(count)' for name in SCORES)}) AS mean"
        ),
        F.sum(when(assignment == previous, count).otherwise(0)).alias("kept"),
        expr(f"if(count(*) > 1, max(array({', '.join(SCORES)})), NULL) AS spare"),
    )
    return sorted(clusters.collect())


def _k_means(points: DataFrame, n_clusters: int) -> tuple[Column, list[Row]]:
    """Run Lloyd's algorithm, one aggregation per iteration, until the cluster assignments stop changing.

    Clusters are initialized from quantile bins of the total score rather than random centroids, so the result is
    deterministic and never worse than those bins. An empty cluster is reseeded with a point from a larger one.
    """
    total_score = sum(col(name).cast("bigint") for name in SCORES)
    quantiles = [i / n_clusters for i in range(1, n_clusters)]
    bin_edges = (
        points.agg(percentile(total_score, quantiles, col("count"))).first()[0] or []
    )
    assignment = sum(((total_score > edge).cast("int") for edge in bin_edges), lit(0))
    clusters = _summarise_clusters(points, assignment, assignment)
    if not clusters:
        return assignment, clusters
    for _ in range(_MAX_PASSES):
        centroids = {cluster.number: cluster.mean for cluster in clusters}
        empty_ids = (i for i in range(n_clusters) if i not in centroids)
        reseeded = dict(
            zip(
                empty_ids,
                (cluster.spare for cluster in clusters if cluster.spare),
                strict=False,
            )
        )
        new_assignment = _nearest_centroid(centroids | reseeded)
        new_clusters = _summarise_clusters(points, new_assignment, assignment)
        if not reseeded and all(
            cluster.kept == cluster.size for cluster in new_clusters
        ):
            return assignment, clusters
        assignment, clusters = new_assignment, new_clusters
    raise ArithmeticError(
        f"no convergence after {_MAX_PASSES} passes: rows still change their group"
    )


def cluster_trajectories(
    trajectories: DataFrame, output_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Add ``cluster_no``, numbered by ascending final score, and write sizes and means to ``<output_dir>/groups``.

    Scores are integers, so k-means runs on the distinct score triples, weighted by count. This makes the cost of an
    iteration independent of the number of initiators.
    """
    trajectories = materialize(trajectories)
    assignment, clusters = _k_means(
        materialize(trajectories.groupBy(*SCORES).count()), n_clusters
    )
    sorted_clusters = sorted(clusters, key=lambda cluster: cluster.mean[::-1])
    summary = create_small_dataframe(
        trajectories.sparkSession,
        (
            (cluster_no, cluster.size, *cluster.mean)
            for cluster_no, cluster in enumerate(sorted_clusters, 1)
        ),
        "cluster_no int, n_initiators bigint, mean_score_0 double, mean_score_6 double, mean_score_12 double",
    )
    publish(summary, f"{output_dir}/groups")
    sorted_ids = lit([cluster.number for cluster in sorted_clusters]).cast("array<int>")
    return trajectories.withColumn(
        "cluster_no", array_position(sorted_ids, assignment).cast("int")
    )
