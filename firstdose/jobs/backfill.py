"""Rebuilding the initiator table of one drug, of several or of all as it stood at past cuts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    lag,
    lit,
    substring_index,
    when,
)

from firstdose.functions.dates import entered_before
from firstdose.functions.names import Drugs
from firstdose.jobs.all_drugs import StackedTable, all_drugs_table
from firstdose.jobs.monthly import build_metadata, drug_table
from firstdose.jobs.snapshots import Cut
from firstdose.operators.joins import bloom_rejected_rows, bloom_filter_rows
from firstdose.plans.cohort import Cohort
from firstdose.plans.narrowing import restrict_to_initiators
from firstdose.plans.registries import Registry
from firstdose.protocol import Protocol
from firstdose.sources.store import StoredTable
from firstdose.sources.tables import Tables
from firstdose.sources.workspace import (
    materialize,
    run_concurrently,
    create_small_dataframe,
)


def monthly_cuts(
    root: str, registry: Registry, start_date: date, end_date: date
) -> list[Cut]:
    """Return the registry's cut for each month from ``start_date`` to ``end_date``, inclusive."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    if not months:
        raise ValueError(
            f"the last cut {end_date} lies before the first cut {start_date}"
        )
    return [
        Cut.for_run(root, registry, date(month // 12, month % 12 + 1, 1))
        for month in months
    ]


def _get_stacked_table(spark: SparkSession, cut: Cut, drugs: Drugs) -> StackedTable:
    """Return a cut's stacked table. Drug lists use a separate table to avoid overwriting the all-drugs table."""
    return (
        all_drugs_table(spark, cut)
        if drugs is None
        else StackedTable(spark, f"{cut.folder}/listed_initiators")
    )


def _get_stored_table(spark: SparkSession, cut: Cut, drugs: Drugs) -> StoredTable:
    return (
        drug_table(spark, cut, drugs)
        if isinstance(drugs, str)
        else _get_stacked_table(spark, cut, drugs).stored
    )


def _build_cut_table(
    cohort: Cohort, cut: Cut, drugs: Drugs, earlier: Cut | None
) -> DataFrame:
    """Build a cut's table, reusing rows from an ``earlier`` cut of this cohort for patients with no new records."""
    input_dfs = [
        df.where(entered_before(cut.cut_date))
        for df in (cohort.visits, cohort.exposures)
    ]
    if earlier is None:
        return replace(cohort, visits=input_dfs[0], exposures=input_dfs[1]).table()
    delta_dfs = (
        cohort.layout.select(df.where(~entered_before(earlier.cut_date)), "id")
        for df in input_dfs
    )
    changed_ids_df = materialize(DataFrame.union(*delta_dfs).distinct())
    visits_df, exposures_df = (
        bloom_filter_rows(df.withColumnRenamed(cohort.layout.id, "id"), changed_ids_df)
        for df in input_dfs
    )
    rebuilt_df = replace(
        cohort,
        visits=visits_df,
        exposures=exposures_df,
        layout=replace(cohort.layout, id="id"),
    ).table()
    return rebuilt_df.unionByName(
        bloom_rejected_rows(
            read_cut(changed_ids_df.sparkSession, earlier, drugs), changed_ids_df
        )
    )


def _write_cut(
    cohort: Cohort, cut: Cut, drugs: Drugs, earlier: Cut | None = None
) -> None:
    spark = cohort.visits.sparkSession
    df = _build_cut_table(cohort, cut, drugs, earlier)
    if isinstance(drugs, str):
        drug_table(spark, cut, drugs).replace(
            df, built_by=build_metadata(cohort.protocol, drugs)
        )
    else:
        _get_stacked_table(spark, cut, drugs).replace_all(
            df, build_metadata(cohort.protocol, drugs)
        )


def read_cut(spark: SparkSession, cut: Cut, drugs: Drugs) -> DataFrame:
    """Read the backfilled table for the given cut and drugs."""
    return (
        drug_table(spark, cut, drugs)
        if isinstance(drugs, str)
        else _get_stacked_table(spark, cut, drugs)
    ).read()


def read_cuts(spark: SparkSession, cuts: Sequence[Cut], drugs: Drugs) -> DataFrame:
    """Read the tables of several cuts into one DataFrame, with ``cut_date`` as the first column.

    The tables are read in a single scan, deriving each row's cut date from its file path. Only tables that have
    received upserts since they were built are read separately.
    """
    paths_by_date = {
        cut.cut_date: _get_stored_table(spark, cut, drugs).folders() for cut in cuts
    }
    unmodified_cuts = [cut for cut in cuts if len(paths_by_date[cut.cut_date]) == 1]
    upserted_cuts = (cut for cut in cuts if cut not in unmodified_cuts)
    dfs = [
        read_cut(spark, cut, drugs).select(lit(cut.cut_date).alias("cut_date"), "*")
        for cut in upserted_cuts
    ]
    if unmodified_cuts:
        reader = spark.read.schema(
            read_cut(spark, unmodified_cuts[0], drugs).schema
        ).option("recursiveFileLookup", True)
        # Spark evaluates this per row, so locate the date by its depth from the end instead of searching the path.
        depth = (
            paths_by_date[unmodified_cuts[0].cut_date][0]
            .removeprefix(unmodified_cuts[0].folder)
            .count("/")
        )
        depth += 2 if isinstance(drugs, str) else 3
        path_suffix = substring_index("_metadata.file_path", "/", -depth)
        cut_date = substring_index(path_suffix, "/", 1).cast("date").alias("cut_date")
        dfs.append(
            reader.parquet(
                *(paths_by_date[cut.cut_date][0] for cut in unmodified_cuts)
            ).select(cut_date, "*")
        )
    return reduce(DataFrame.unionByName, dfs)


def run_backfill(
    live_tables: Tables,
    root: str,
    registry: Registry,
    drugs: Drugs,
    start_date: date,
    end_date: date,
    *,
    protocol: Protocol | None = None,
    edition: str | None = None,
) -> DataFrame:
    """Build the missing tables for cuts from ``start_date`` to ``end_date`` and return a summary of every cut.

    Each cut includes only rows entered before its date. ``protocol`` defaults to the registry's protocol. A cut is
    complete once a table with the same protocol and drugs is committed, so a rerun skips completed cuts and rebuilds
    any that were partially written or built with another protocol. Tables are labelled if ``edition`` is given.

    The first pending cut is built in full. Later cuts are incremental, rebuilding only patients with newer records.
    """
    spark = live_tables.spark
    cuts = monthly_cuts(root, registry, start_date, end_date)
    expected_metadata = build_metadata(protocol or registry.protocol, drugs)
    pending_cuts = [
        cut
        for cut in cuts
        if _get_stored_table(spark, cut, drugs).built_by() != expected_metadata
    ]
    if pending_cuts:
        cohort = registry.cohort(live_tables, drugs, protocol=protocol, edition=edition)
        cohort = (
            cohort
            if drugs is None
            else restrict_to_initiators(cohort, carry=["entered_at"])
        )
        base_cut, *later_cuts = pending_cuts
        _write_cut(cohort, base_cut, drugs)
        run_concurrently(
            spark,
            (partial(_write_cut, cohort, cut, drugs, base_cut) for cut in later_cuts),
        )
    return describe_cuts(spark, cuts, drugs)


def describe_cuts(spark: SparkSession, cuts: Sequence[Cut], drugs: Drugs) -> DataFrame:
    """Count each cut's stored rows and patients, and the patients who entered or left since the previous cut."""
    cut_index = (
        array_position(lit([cut.cut_date for cut in cuts]), col("cut_date")).cast("int")
        - 1
    )
    patients_df = (
        read_cuts(spark, cuts, drugs)
        .groupBy("id", cut_index.alias("cut"))
        .agg(
            count("*").alias("rows"),
            count("fu_grp").alias("followups"),
            F.max("cumstop").alias("stopped"),
            F.max("cumswitch").alias("switched"),
        )
    )
    in_previous_cut = (
        lag("cut").over(Window.partitionBy("id").orderBy("cut")) == col("cut") - 1
    )
    counts_df = (
        patients_df.withColumn("stayed", in_previous_cut)
        .groupBy("cut")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum("followups").alias("n_followups"),
            count("*").alias("n_patients"),
            F.sum("stopped").alias("n_stopped"),
            F.sum("switched").alias("n_switched"),
            count_if("stayed").alias("n_stayed"),
        )
    )
    previous_counts_df = patients_df.groupBy((col("cut") + 1).alias("cut")).agg(
        count("*").alias("n_before")
    )
    dates_df = create_small_dataframe(
        spark, enumerate(cut.cut_date for cut in cuts), "cut int, cut_date date"
    )
    summary_df = (
        dates_df.join(counts_df, "cut", "left")
        .join(previous_counts_df, "cut", "left")
        .fillna(0)
    )
    has_previous = col("cut") > 0
    turnover_cols = {
        "n_entered": when(has_previous, col("n_patients") - col("n_stayed")),
        "n_left": when(has_previous, col("n_before") - col("n_stayed")),
    }
    return summary_df.withColumns(turnover_cols).drop("cut", "n_stayed", "n_before")
