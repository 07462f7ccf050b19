"""Read registry tables from a folder by name and validate them against their declared schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firstdose.functions.dates import entered_before
from firstdose.functions.labels import Codebook, Labels
from firstdose.sources.ordinals import with_row_numbers
from firstdose.sources.schemas import (
    LOOKUP_TABLES,
    SCHEMAS,
    SNAPSHOT_TABLES,
    validate_schema,
)
from firstdose.sources.store import StoredTable
from firstdose.sources.workspace import (
    collect_bounded,
    run_concurrently,
    create_small_dataframe,
)

CURRENT_EDITION = "current"
LEGACY_EDITION = "legacy"


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``folder``, each either a raw ``<name>.parquet`` or a stored table ``<name>``.

    Attributes:
        lookups: location of the drug class and label lookup tables, if not in ``folder``.
        cut_date: exclude rows entered on or after this date.
        copies: validated DataFrames, by table name, to read instead of the source tables.
    """

    spark: SparkSession
    folder: str
    lookups: str | None = None
    cut_date: date | None = None
    copies: Mapping[str, DataFrame] = field(default_factory=dict, compare=False)

    def as_of(self, cut_date: date) -> Tables:
        """Return a point-in-time view of the tables as of ``cut_date``."""
        return replace(self, cut_date=cut_date)

    def read(self, name: str) -> DataFrame:
        """Read a table with exactly its declared columns.

        The file schema is validated first, because Spark would silently fill a declared but missing column with nulls.
        Visits and drug records delivered without ``row_no`` are numbered in storage order.
        """
        path = f"{self.lookups if self.lookups and name in LOOKUP_TABLES else self.folder}/{name}"
        expected_schema = SCHEMAS[name]
        stored_table = StoredTable(self.spark, path)
        if name in self.copies:
            rows = self.copies[name]
        elif stored_table.exists():
            stored_rows = stored_table.read()
            validate_schema(stored_rows.schema, name)
            rows = stored_rows.select(*expected_schema.names)
        else:
            rows = self._delivered(f"{path}.parquet", name)
        return (
            rows.where(entered_before(self.cut_date))
            if self.cut_date and "entered_at" in expected_schema.names
            else rows
        )

    def variable_labels(self, edition: str = CURRENT_EDITION) -> dict[str, str]:
        """Return each column's label for the given edition."""
        rows = self.read("column_labels").where(col("edition") == edition)
        return {
            row.column_name: row.label for row in collect_bounded(rows, "column_labels")
        }

    def value_labels(self, edition: str = CURRENT_EDITION) -> dict[str, dict[int, str]]:
        """Return each column's code-to-label mapping for the given edition."""
        labels_by_column: dict[str, dict[int, str]] = defaultdict(dict)
        for row in collect_bounded(
            self.read("value_labels").where(col("edition") == edition), "value_labels"
        ):
            labels_by_column[row.column_name][row.code] = row.label
        return dict(labels_by_column)

    def codebook(self, edition: str = CURRENT_EDITION) -> Codebook:
        """Return the variable and value labels for the given edition."""
        readers = (
            partial(reader, edition)
            for reader in (self.variable_labels, self.value_labels)
        )
        variables, values = run_concurrently(self.spark, readers)
        return {
            name: Labels(variables.get(name), values.get(name, {}))
            for name in variables.keys() | values.keys()
        }

    def _delivered(self, path: str, name: str) -> DataFrame:
        expected_schema = SCHEMAS[name]
        actual_schema = self.spark.read.parquet(path).schema
        if name not in SNAPSHOT_TABLES or "row_no" in actual_schema.names:
            validate_schema(actual_schema, name)
            return self.spark.read.schema(expected_schema).parquet(path)
        validate_schema(actual_schema.add(expected_schema["row_no"]), name)
        return with_row_numbers(self.spark.read.schema(expected_schema).parquet(path))


def codebook_to_dataframe(spark: SparkSession, codebook: Codebook) -> DataFrame:
    """Convert a codebook to a DataFrame with one row per value label and one, with a null ``code``, per variable label."""
    variable_rows = [
        (name, None, labels.variable)
        for name, labels in codebook.items()
        if labels.variable is not None
    ]
    value_rows = [
        (name, code, label)
        for name, labels in codebook.items()
        for code, label in labels.values.items()
    ]
    return create_small_dataframe(
        spark, variable_rows + value_rows, "column_name string, code int, label string"
    )
