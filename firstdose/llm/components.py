"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges are directed from ``high`` to ``low``. Each step needs only the minimum neighbour of each vertex, which Spark
aggregates map-side, and one join, salted for high-degree vertices. Even long chains converge in a few iterations.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when

from firstdose.operators.joins import find_hot_keys_by_load, salted_join
from firstdose.sources.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each ``vertex`` in a two-column edge list with its ``root``, the smallest vertex in its component.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are ignored. Iteration stops
    when every component is a star. Each step is materialized, so losing an executor recomputes at most one step.
    """
    edges_df = pairs_df.toDF("one", "other").where("one != other")
    edges_df = edges_df.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    steps = cycle((_large_star, _small_star))
    while True:
        edges_df = materialize(edges_df.distinct())
        vertices_df = materialize(_aggregate_neighbours(edges_df))
        if vertices_df.where("n_lower > 1 OR (n_lower = 1 AND n_higher > 0)").isEmpty():
            return vertices_df.select("vertex", col("lowest").alias("root"))
        edges_df = next(steps)(edges_df, vertices_df)


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    """Compute each vertex's ``lowest`` neighbour (including itself) and its lower and higher neighbour counts."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, 1, low, 0) AS (vertex, looks_down)", "low"
    )
    return endpoints_df.groupBy("vertex").agg(
        F.min("low").alias("lowest"),
        F.sum("looks_down").alias("n_lower"),
        F.sum(1 - col("looks_down")).alias("n_higher"),
    )


def _large_star(edges_df: DataFrame, vertices_df: DataFrame) -> DataFrame:
    """Connect each vertex's higher neighbours to its minimum neighbour, which may be the vertex itself."""
    return _with_min_neighbour(edges_df, vertices_df, "low", "n_higher").select(
        "high", col("lowest").alias("low")
    )


def _small_star(edges_df: DataFrame, vertices_df: DataFrame) -> DataFrame:
    """Connect each vertex and its other lower neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _with_min_neighbour(edges_df, vertices_df, "high", "n_lower").select(
        new_high.alias("high"), col("lowest").alias("low")
    )


def _with_min_neighbour(
    edges_df: DataFrame, vertices_df: DataFrame, join_key: str, degree_col: str
) -> DataFrame:
    endpoints_df = vertices_df.where(col(degree_col) > 0).withColumnRenamed(
        "vertex", join_key
    )
    hot_keys = find_hot_keys_by_load(endpoints_df, join_key, col(degree_col))
    return salted_join(
        edges_df,
        endpoints_df.select(join_key, "lowest"),
        join_key,
        hot_keys,
        struct("high", "low"),
    )
