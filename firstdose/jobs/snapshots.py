"""Monthly registry snapshots, stored under ``<root>/<registry>/<year>/<cut date>``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from firstdose.plans.registries import Registry
from firstdose.sources.store import StoredTable
from firstdose.sources.tables import Tables
from firstdose.sources.workspace import run_concurrently, create_small_dataframe


@dataclass(frozen=True)
class Cut:
    """A monthly data cut of a registry. Its snapshot and derived tables share one folder under ``root``."""

    root: str
    registry: Registry
    cut_date: date

    @classmethod
    def for_run(cls, root: str, registry: Registry, run_date: date) -> Cut:
        """Return the data cut to use for the given run date."""
        return cls(root, registry, registry.cut_date(run_date))

    @property
    def folder(self) -> str:
        """Path to this cut's folder."""
        return f"{self.root}/{self.registry.cut_folder(self.cut_date)}"

    @property
    def table_names(self) -> tuple[str, str]:
        """Names of the tables in the snapshot."""
        return self.registry.visits_table, self.registry.drugs_table

    def tables(self, spark: SparkSession, lookups: str | None = None) -> Tables:
        """Return the snapshot tables without accessing other cuts. ``lookups`` defaults to ``<root>/lookups``."""
        return Tables(spark, self.folder, lookups or f"{self.root}/lookups")


def _write_snapshot_table(source: Tables, cut: Cut, name: str) -> None:
    StoredTable(source.spark, f"{cut.folder}/{name}").replace(source.read(name))


def snapshot_delivery(delivery: Tables, cut: Cut) -> None:
    """Write a full, unmodified delivery as the snapshot for a cut."""
    run_concurrently(
        delivery.spark,
        (
            partial(_write_snapshot_table, delivery, cut, name)
            for name in cut.table_names
        ),
    )


def take_snapshots(live_tables: Tables, cuts: Sequence[Cut]) -> None:
    """Snapshot the rows entered before each cut date. Other cuts are not modified."""
    jobs = (
        partial(_write_snapshot_table, live_tables.as_of(cut.cut_date), cut, name)
        for cut in cuts
        for name in cut.table_names
    )
    run_concurrently(live_tables.spark, jobs)


def describe_snapshots(spark: SparkSession, cuts: Sequence[Cut]) -> DataFrame:
    """Return row and patient counts for each stored snapshot table, including empty tables."""
    cut_tables = [(cut, name) for cut in cuts for name in cut.table_names]
    snapshot_dfs = (
        cut.tables(spark)
        .read(name)
        .select(lit(snapshot_id).alias("snapshot"), "id", "row_no")
        for snapshot_id, (cut, name) in enumerate(cut_tables)
    )
    combined_df = reduce(DataFrame.union, snapshot_dfs)
    counts_df = combined_df.groupBy("snapshot").agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_patients"),
        F.max("row_no").alias("max_row_no"),
    )
    inventory_df = create_small_dataframe(
        spark,
        (
            (
                snapshot_id,
                cut.registry.name,
                name,
                cut.cut_date,
                cut.registry.cut_folder(cut.cut_date),
            )
            for snapshot_id, (cut, name) in enumerate(cut_tables)
        ),
        "snapshot int, registry string, table_name string, cut_date date, folder string",
    )
    return (
        inventory_df.join(counts_df, "snapshot", "left")
        .drop("snapshot")
        .fillna(0, ["n_rows", "n_patients"])
    )
