"""Find drug names missing from the drug class lookup table and suggest corrections by fuzzy matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substring,
)

from firstdose.functions.names import clean_name
from firstdose.sources.workspace import broadcast_if_small


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _extract_segment(column: str, shift: Column, n_segments: int) -> Column:
    """Return the substring at segment ``piece_no`` of a name of length ``listed_length``, offset by ``shift``."""
    start, end = (
        expr(f"int(listed_length * (piece_no + {step}) DIV {n_segments})")
        for step in (0, 1)
    )
    return substring(column, greatest(start + shift, lit(0)) + 1, end - start)


def fuzzy_match_drug_names(
    names: DataFrame, drug_classes: DataFrame, max_edits: int
) -> DataFrame:
    """Return the closest listed name and its class for each distinct ``drug`` with a match within ``max_edits``.

    Each listed name is split into ``max_edits + 1`` segments, so at least one segment must appear unchanged in a
    match, shifted by at most ``max_edits`` positions. An equi-join with the segments as blocking keys therefore
    finds every match without a cross join.
    """
    n_segments = max_edits + 1
    blocking_keys = ["listed_length", "piece_no", "piece"]
    listed_segments = (
        drug_classes.withColumn("listed_length", length("drug_name"))
        .withColumn("piece_no", _explode_range(0, max_edits))
        .withColumn("piece", _extract_segment("drug_name", lit(0), n_segments))
    )
    probes = (
        names.select("drug")
        .withColumn(
            "listed_length",
            _explode_range(length("drug") - max_edits, length("drug") + max_edits),
        )
        .withColumn("piece_no", _explode_range(0, max_edits))
        .withColumn("shift", _explode_range(-max_edits, max_edits))
        .withColumn("piece", _extract_segment("drug", col("shift"), n_segments))
    )
    candidates = probes.join(
        broadcast_if_small(listed_segments), blocking_keys
    ).withColumn("edits", levenshtein("drug", "drug_name"))
    best_match = F.min(struct("edits", "drug_name", "drug_category"))
    return (
        candidates.where(col("edits") <= max_edits)
        .groupBy("drug")
        .agg(
            best_match["drug_name"].alias("suggested_name"),
            best_match["drug_category"].alias("suggested_category"),
        )
    )


def find_unlisted_drug_names(
    events: DataFrame, drug_classes: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unlisted cleaned drug name with its usage counts and ``fuzzy_match_drug_names`` suggestion."""
    usage_counts = (
        events.groupBy(clean_name("drugkey").alias("drug"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("id").alias("n_patients"),
            count_if(col("init") == 1).alias("n_initiations"),
        )
        .where("drug != ''")
    )
    unlisted = usage_counts.join(
        drug_classes.select(col("drug_name").alias("drug")), "drug", "left_anti"
    )
    return unlisted.join(
        fuzzy_match_drug_names(unlisted, drug_classes, max_edits), "drug", "left"
    )
