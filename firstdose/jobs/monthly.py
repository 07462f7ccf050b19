"""The monthly job: from a cut's snapshot to one drug's labelled initiator table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstdose.functions.names import Drugs, to_drug_list, folder_name
from firstdose.jobs.snapshots import Cut
from firstdose.layout import VISIT_KEY
from firstdose.plans.narrowing import restrict_to_initiators
from firstdose.protocol import Protocol
from firstdose.sources.store import StoredTable
from firstdose.sources.tables import CURRENT_EDITION

FILE_FORMATS = ("parquet", "orc")


def build_metadata(protocol: Protocol, drugs: Drugs) -> dict:
    """What is stored with an initiator table to tell by which rules, and for which drugs, it was built."""
    return {
        "protocol": protocol.as_record(),
        "drugs": None if drugs is None else sorted(to_drug_list(drugs)),
    }


def drug_table(
    spark: SparkSession, cut: Cut, drug: str, file_format: str = "parquet"
) -> StoredTable:
    """Where a cut keeps one drug's initiator table in one of the ``FILE_FORMATS``."""
    return StoredTable(
        spark, f"{cut.folder}/initiators/{folder_name(drug)}/{file_format}"
    )


def build_monthly_table(
    spark: SparkSession,
    cut: Cut,
    drug: str,
    *,
    protocol: Protocol | None = None,
    lookups: str | None = None,
    check_keys: bool = False,
) -> DataFrame:
    """One drug's labelled initiator table from a cut's snapshot, by the registry's protocol unless one is given.

    With ``check_keys``, a snapshot that breaks one of the registry's key rules raises ``CardinalityError``.
    """
    tables = cut.tables(spark, lookups)
    source = cut.registry.checked(tables) if check_keys else tables
    return restrict_to_initiators(
        cut.registry.cohort(source, drug, protocol=protocol, edition=CURRENT_EDITION)
    ).table()


def run_monthly(
    spark: SparkSession,
    cut: Cut,
    drug: str,
    *,
    protocol: Protocol | None = None,
    lookups: str | None = None,
    check_keys: bool = False,
) -> DataFrame:
    """Write the ``build_monthly_table`` result in both file formats, overwriting any earlier run, and read it back.

    Rows are globally sorted by patient and visit, which also splits a skewed patient across partitions. The
    second format is written from the first, so the table is computed only once.
    """
    df = build_monthly_table(
        spark, cut, drug, protocol=protocol, lookups=lookups, check_keys=check_keys
    )
    metadata = build_metadata(protocol or cut.registry.protocol, drug)
    for file_format in FILE_FORMATS:
        table = drug_table(spark, cut, drug, file_format)
        table.replace(
            df.orderBy(*VISIT_KEY), file_format=file_format, built_by=metadata
        )
        df = table.read()
    return drug_table(spark, cut, drug).read()
