"""Publishing an initiator table only from a delivery whose keys are sound."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from firstdose.jobs.all_drugs import StackedTable
from firstdose.operators.guards import CardinalityError
from firstdose.plans.registries import Registry
from firstdose.protocol import Protocol
from firstdose.sources.store import StoredTable
from firstdose.sources.tables import Tables
from firstdose.sources.workspace import create_small_dataframe

_LOG_SCHEMA = (
    "run_no int, status string, n_violations bigint, n_rows bigint, n_initiators bigint, n_followups bigint, "
    "delivery string, violations array<struct<table_name: string, rule: string, n_keys: bigint, example: string>>"
)


class Release:
    """A registry's analyst-facing all-drug ``table`` and the audit ``log`` of submitted deliveries.

    The log has one row per run: its status (``published`` or ``refused``), the ``violations`` with their tables and
    rules, and the size of the table read back after the run.
    """

    def __init__(self, spark: SparkSession, folder: str, registry: Registry) -> None:
        self.spark, self.registry = spark, registry
        self.table = StackedTable(spark, f"{folder}/all_initiators")
        self.log = StoredTable(spark, f"{folder}/release_log")

    def offer(
        self,
        delivery: Tables,
        *,
        protocol: Protocol | None = None,
        edition: str | None = None,
    ) -> DataFrame:
        """Rebuild the table from a delivery if it passes key validation, and return the run's log entry.

        A rejected delivery leaves the last published table, if any, unchanged.
        """
        try:
            validated_tables, violations = self.registry.checked(delivery), ()
        except CardinalityError as error:
            violations = error.violations
        else:
            cohort = self.registry.cohort(
                validated_tables, protocol=protocol, edition=edition
            )
            self.table.replace(cohort.table(), protocol=cohort.protocol)
        outcome = "refused" if violations else "published", sum(
            violation.n_keys for violation in violations
        )
        entry = (
            self._next_run(),
            *outcome,
            *self._size(),
            delivery.folder,
            list(map(astuple, violations)),
        )
        return self.log.append(create_small_dataframe(self.spark, [entry], _LOG_SCHEMA))

    def _next_run(self) -> int:
        return self.log.read().count() + 1 if self.log.exists() else 1

    def _size(self) -> tuple[int, int, int]:
        if not self.table.stored.exists():
            return 0, 0, 0
        return tuple(
            self.table.read()
            .agg(count("*"), count_distinct("id", "druggrp"), count("fu_grp"))
            .first()
        )
