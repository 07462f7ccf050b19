"""Per-registry configuration for the cohort steps: source tables, column mappings and data cut dates."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firstdose.functions.labels import with_labels
from firstdose.functions.names import Drugs
from firstdose.layout import Layout
from firstdose.operators.guards import CardinalityError, UniqueKey, Violation
from firstdose.operators.recode import DRUG_CLASSES_UNIQUE_KEY, events_as_exposures
from firstdose.plans.cohort import Cohort
from firstdose.protocol import (
    BIOLOGIC,
    JAK_INHIBITOR,
    MONTHLY_WINDOWS,
    PDE4_INHIBITOR,
    TYK2_INHIBITOR,
    Protocol,
)
from firstdose.sources.tables import Tables
from firstdose.sources.workspace import (
    collect_bounded,
    broadcast_if_small,
    run_concurrently,
)


@dataclass(frozen=True)
class Registry:
    """A registry that provides visits and preprocessed exposure records, with a monthly data cut on ``cut_day``."""

    name: str
    cut_day: int
    visits_table: str
    drugs_table: str
    protocol: Protocol
    layout: Layout = Layout()

    def cut_date(self, run_date: date) -> date:
        """Return the data cut date in the month of ``run_date``, even if it falls after ``run_date``."""
        return run_date.replace(day=self.cut_day)

    def cut_folder(self, cut_date: date) -> str:
        """Return a data cut's path relative to the root folder, e.g. ``A/2025/2025-01-01``."""
        return f"{self.name}/{cut_date.year:04d}/{cut_date.isoformat()}"

    def exposures(self, tables: Tables) -> DataFrame:
        """Return the drug exposure records with all columns named in the layout."""
        return tables.read(self.drugs_table)

    def all_drugs(self, tables: Tables) -> Drugs:
        """Return ``None`` (no filter) to select every drug name in the data, without normalization."""
        return None

    def key_rules(self) -> list[UniqueKey]:
        """Return the unique key constraints that the cohort steps rely on."""
        return [
            UniqueKey(name, (self.layout.id, self.layout.row_no))
            for name in (self.visits_table, self.drugs_table)
        ]

    def checked(self, tables: Tables) -> Tables:
        """Validate ``key_rules`` and return staged copies of the required columns, reading each source table once.

        Raises a ``CardinalityError`` listing each failing table and constraint, even if no cohort would be affected.
        """

        def stage_and_validate(key: UniqueKey) -> tuple[DataFrame, Violation | None]:
            df = tables.read(key.table_name)
            unused_columns = set(df.columns) - self.layout.names() - {"entered_at"}
            return key.staged(
                df.drop(*unused_columns) if key.table_name == self.visits_table else df
            )

        keys = self.key_rules()
        staged_dfs, violations = zip(
            *run_concurrently(
                tables.spark, (partial(stage_and_validate, key) for key in keys)
            ),
            strict=True,
        )
        if any(violations):
            raise CardinalityError(list(filter(None, violations)))
        return replace(
            tables,
            copies={
                key.table_name: df for key, df in zip(keys, staged_dfs, strict=True)
            },
        )

    def cohort(
        self,
        tables: Tables,
        drugs: Drugs = None,
        *,
        protocol: Protocol | None = None,
        edition: str | None = None,
    ) -> Cohort:
        """Build the initiator cohort for ``drugs`` (default: all), applying codebook labels if ``edition`` is given."""
        visits, exposures, codebook = run_concurrently(
            tables.spark,
            [
                lambda: tables.read(self.visits_table),
                lambda: self.exposures(tables),
                lambda: tables.codebook(edition) if edition else {},
            ],
        )
        target_drugs = self.all_drugs(tables) if drugs is None else drugs
        return Cohort(
            visits,
            with_labels(exposures, codebook),
            target_drugs,
            protocol or self.protocol,
            self.layout,
        )


class EventRegistry(Registry):
    """A registry that provides raw drug events, whose classes, reason categories and dates must be derived."""

    def exposures(self, tables: Tables) -> DataFrame:
        return events_as_exposures(
            tables.read(self.drugs_table),
            broadcast_if_small(tables.read("drug_classes")),
        )

    def key_rules(self) -> list[UniqueKey]:
        return [*super().key_rules(), DRUG_CLASSES_UNIQUE_KEY]

    def all_drugs(self, tables: Tables) -> Drugs:
        """Return the drug names that the ``drug_classes`` lookup table maps to an eligible class."""
        eligible_df = tables.read("drug_classes").where(
            col("drug_category").isin(*self.protocol.categories)
        )
        return [row.drug_name for row in collect_bounded(eligible_df, "drug_classes")]


REGISTRY_A = Registry(
    name="A",
    cut_day=1,
    visits_table="visits_a",
    drugs_table="exposures_a",
    protocol=Protocol(windows=MONTHLY_WINDOWS),
)

# Initiation and prior therapy dates can come from any event, even a stop; switch dates require a start marker.
REGISTRY_B = EventRegistry(
    name="B",
    cut_day=5,
    visits_table="visits_b",
    drugs_table="drug_events_b",
    protocol=Protocol(
        categories=(BIOLOGIC, PDE4_INHIBITOR, JAK_INHIBITOR, TYK2_INHIBITOR),
        windows=MONTHLY_WINDOWS,
    ),
    layout=Layout(
        generic_key="drugkey",
        init_generic="init",
        generic_start_date="drugdate",
        generic_stop_date="drug_stop_date",
        switch_date="drug_start_date",
        reason_1="reason1",
        reason_2="reason2",
        reason_3="reason3",
        reason_1_category="reason1_3cat",
        reason_2_category="reason2_3cat",
        reason_3_category="reason3_3cat",
    ),
)

REGISTRIES = {registry.name: registry for registry in (REGISTRY_A, REGISTRY_B)}
