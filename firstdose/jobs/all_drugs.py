"""Stacked initiator table for all drugs, partitioned so that each drug can be read or rebuilt independently."""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firstdose.functions.names import Drugs, to_drug_list, is_one_of
from firstdose.jobs.monthly import build_metadata
from firstdose.jobs.snapshots import Cut
from firstdose.protocol import Protocol
from firstdose.sources.store import StoredTable
from firstdose.sources.tables import CURRENT_EDITION, Tables
from firstdose.sources.workspace import create_small_dataframe

# Partition by a hash of the drug name, because raw names may be empty, very long or differ only by case.
DRUG_FOLDER = "drug_hash"
MAX_FILES_PER_TASK = 20


class StackedTable:
    """A stored table with a ``druggrp`` column, partitioned by drug."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.stored = StoredTable(spark, path)

    def read(self, drugs: Drugs = None) -> DataFrame:
        """Read the rows for the given drugs (all by default), using partition pruning to skip the rest."""
        df = self.stored.read()
        if drugs is not None:
            df = df.where(
                col(DRUG_FOLDER).isin(
                    [crc32(drug.encode()) for drug in to_drug_list(drugs)]
                )
            )
        return df.where(is_one_of(col("druggrp"), drugs)).drop(DRUG_FOLDER)

    def protocol(self) -> Protocol | None:
        """Return the protocol used to build the table, or ``None`` if the table or its build metadata is missing."""
        metadata = self.stored.built_by()
        return Protocol.from_record(metadata["protocol"]) if metadata else None

    def replace_all(
        self, rows: DataFrame, metadata: dict | None, drugs: Drugs = None
    ) -> None:
        """Overwrite the whole table with ``rows``, which cover ``drugs``, and store the ``build_metadata`` result."""
        self.stored.replace(
            _rebalance_by_drug(rows, drugs),
            partition_by=[DRUG_FOLDER],
            built_by=metadata,
        )

    def replace(
        self, rows: DataFrame, drugs: Drugs = None, protocol: Protocol | None = None
    ) -> None:
        """Overwrite the given drugs, or the whole table, with ``rows``. A listed drug absent from ``rows`` is deleted.

        To avoid mixing protocols, the whole table is overwritten if it was built with a different protocol.
        """
        stored_protocol = self.protocol()
        protocol_changed = (
            protocol
            and stored_protocol
            and protocol.as_record() != stored_protocol.as_record()
        )
        if drugs is None or protocol_changed or not self.stored.exists():
            self.replace_all(
                rows, build_metadata(protocol, drugs) if protocol else None, drugs
            )
        else:
            drugs_df = create_small_dataframe(
                rows.sparkSession,
                ([drug] for drug in to_drug_list(drugs)),
                "druggrp string",
            )
            self.stored.upsert(
                _rebalance_by_drug(rows, drugs), ["druggrp"], remove=drugs_df
            )

    def upsert(self, rows: DataFrame, key: Sequence[str], *, remove: DataFrame) -> None:
        """See ``StoredTable.upsert``."""
        self.stored.upsert(_rebalance_by_drug(rows), key, remove=remove)


def _rebalance_by_drug(rows: DataFrame, drugs: Drugs = None) -> DataFrame:
    """Add the partition column and rebalance on it to avoid small files. Unlike repartition, this splits skewed keys.

    Rebalancing is skipped for short drug lists, where it would limit parallelism to a few tasks.
    """
    hashed_df = rows.withColumn(DRUG_FOLDER, F.crc32("druggrp"))
    skip_rebalance = (
        drugs is not None and len(to_drug_list(drugs)) <= MAX_FILES_PER_TASK
    )
    return hashed_df if skip_rebalance else hashed_df.hint("rebalance", DRUG_FOLDER)


def all_drugs_table(spark: SparkSession, cut: Cut) -> StackedTable:
    """Where a cut keeps its stacked initiator table."""
    return StackedTable(spark, f"{cut.folder}/all_initiators")


def run_all_drugs(
    spark: SparkSession,
    cut: Cut,
    drugs: Drugs = None,
    *,
    protocol: Protocol | None = None,
    source: Tables | None = None,
    edition: str | None = CURRENT_EDITION,
) -> DataFrame:
    """Build and store the initiators for the given drugs (all by default) in one pass, and return the whole table.

    ``protocol`` defaults to the registry's protocol and ``source`` to the cut's snapshot. If the protocol matches
    the stored table's, only the given drugs are overwritten.
    """
    table = all_drugs_table(spark, cut)
    cohort = cut.registry.cohort(
        source or cut.tables(spark), drugs, protocol=protocol, edition=edition
    )
    table.replace(cohort.table(), drugs, cohort.protocol)
    return table.read()
