"""Variable and value labels stored as column metadata.

Spark preserves metadata through joins and Parquet files but drops it in aggregations and conditionals, so each
step reads the labels from its source columns and reapplies them to its final output.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, map_from_arrays

from firstdose.functions.names import quoted


@dataclass(frozen=True)
class Labels:
    """A column's description (``variable``) and its code-to-label mapping (``values``)."""

    variable: str | None = None
    values: Mapping[int, str] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, name: str) -> Labels:
        """Read the labels of a DataFrame column."""
        return cls.from_metadata(df.schema[name].metadata)

    @classmethod
    def from_metadata(cls, metadata: Mapping) -> Labels:
        """Parse labels from column metadata."""
        return cls(
            metadata.get("label"),
            {int(code): label for code, label in metadata.get("labels", {}).items()},
        )

    def metadata(self) -> dict:
        """Serialize the labels as Spark column metadata."""
        metadata: dict = {}
        if self.variable is not None:
            metadata["label"] = self.variable
        if self.values:
            metadata["labels"] = {
                str(code): label for code, label in sorted(self.values.items())
            }
        return metadata


Codebook = Mapping[str, Labels]
"""Labels by column name."""


def codebook_of(df: DataFrame) -> Codebook:
    """Return a codebook of all labelled columns in ``df``."""
    labels_by_column = {name: Labels.of(df, name) for name in df.columns}
    return {
        name: labels for name, labels in labels_by_column.items() if labels != Labels()
    }


def with_labels(df: DataFrame, codebook: Codebook) -> DataFrame:
    """Apply the codebook's labels to the matching columns of ``df``."""

    def label_column(name: str) -> Column | str:
        if name not in codebook:
            return quoted(name)
        return expr(quoted(name)).alias(name, metadata=codebook[name].metadata())

    return df.select(*map(label_column, df.columns))


def value_label(df: DataFrame, name: str) -> Column:
    """Map a column's codes to their labels, returning null for null or unlabelled codes."""
    value_labels = Labels.of(df, name).values
    if not value_labels:
        return lit(None).cast("string")
    return map_from_arrays(lit(list(value_labels)), lit(list(value_labels.values())))[
        col(quoted(name))
    ]


def replace_codes_with_labels(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the codes in ``columns`` with their value labels, for tools that drop metadata.

    Unlabelled codes are cast to strings, and nulls are preserved.
    """
    label_exprs = {
        name: coalesce(value_label(df, name), col(quoted(name)).cast("string"))
        for name in columns
    }
    return with_labels(
        df.withColumns(label_exprs),
        {name: Labels(Labels.of(df, name).variable) for name in label_exprs},
    )
