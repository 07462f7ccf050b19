"""Exchanging initiator tables in Stata's format: handing one to statisticians, and taking in production's."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import FractionalType, NumericType, StringType, StructField

from firstdose.functions.labels import Labels, codebook_of, with_labels
from firstdose.functions.names import quoted
from firstdose.jobs.qc import COMPARISON_KEY, run_quality_check
from firstdose.jobs.snapshots import Cut
from firstdose.operators.compare import with_patient_id
from firstdose.sources.stata import count_tags, read_stata, tag_column, write_stata
from firstdose.sources.store import publish
from firstdose.sources.workspace import run_concurrently

_DESCRIPTION_SCHEMA = (
    "column_name: string, kind: string, variable_label: string, n_value_labels: int, n_rows: bigint, "
    "n_missing: bigint, n_tagged: bigint, min_value: string, max_value: string"
)


def export_table(
    df: DataFrame, path: str, *, order: Sequence[str] = (), single_file: bool = False
) -> DataFrame:
    """Write a stored table to Stata files, optionally sorted by ``order``, and return the data read back.

    Stata has no 64-bit integers, so the result is cast back to the input types. Null strings become empty strings.
    """
    write_stata(df.orderBy(*order) if order else df, path, single_file=single_file)
    exported_df = read_stata(df.sparkSession, path)
    typed_df = exported_df.select(
        *(
            col(quoted(name)).cast(df.schema[name].dataType)
            for name in exported_df.columns
        )
    )
    return with_labels(typed_df, codebook_of(exported_df))


def import_table(
    spark: SparkSession, source: str, path: str, *, code_page: str | None = None
) -> DataFrame:
    """Import the Stata file or files at ``source`` as a labelled table and return its ``describe_variables`` profile.

    The legacy ``subject_number`` column is renamed to ``id``, and all missing-value codes become null. The profile is
    also written to ``<path>_variables``. Files from Stata 13 and earlier require a ``code_page``.
    """
    raw_df = read_stata(spark, source, code_page=code_page)
    tags_df = count_tags(spark, source, code_page=code_page)
    stored_df, counts = run_concurrently(
        spark, [lambda: publish(with_patient_id(raw_df), path), tags_df.collect]
    )
    column_mapping = dict(zip(raw_df.columns, stored_df.columns, strict=True))
    return publish(
        describe_variables(stored_df, {column_mapping[name]: n for name, n in counts}),
        f"{path}_variables",
    )


def compare_with_stata(
    spark: SparkSession,
    cut: Cut,
    new_path: str,
    production_path: str,
    report_date: date,
    key: Sequence[str] = COMPARISON_KEY,
    *,
    code_page: str | None = None,
) -> DataFrame:
    """Import production's Stata table into the cut's folder and compare it using ``run_quality_check``.

    Null and empty strings are treated as equal. Returns the profile of each imported column with ``n_different``,
    which is null for columns that were not compared.
    """
    imported_path = f"{cut.folder}/production"
    profile_df = import_table(
        spark, production_path, imported_path, code_page=code_page
    )
    report_df = run_quality_check(
        spark, cut, new_path, imported_path, report_date, key, null_text_is_empty=True
    )
    return profile_df.join(
        report_df.select("column_name", "n_different"), "column_name", "left"
    )


def describe_variables(
    df: DataFrame, tag_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Profile a table in one scan: one row per column with its ``kind`` (number, date or text), labels and counts.

    ``n_missing`` counts nulls and empty strings. ``n_tagged`` counts tagged nulls, falling back to ``tag_counts`` for
    columns without a ``tag_column``. Min and max values are returned as strings, with whole numbers formatted without
    a decimal point or exponent. Both are null for string columns.
    """

    def profile_column(field: StructField) -> Column:
        value, labels, tag = (
            col(quoted(field.name)),
            Labels.of(df, field.name),
            tag_column(field.name),
        )
        if isinstance(field.dataType, StringType):
            kind, value, min_max = "text", nullif(value, lit("")), [lit(None)] * 2
        else:
            kind = "number" if isinstance(field.dataType, NumericType) else "date"
            min_max = [
                _cast_to_string(agg_func(value), field) for agg_func in (F.min, F.max)
            ]
        n_tagged = (
            count(quoted(tag))
            if tag in df.columns
            else lit((tag_counts or {}).get(field.name, 0))
        )
        literals = map(lit, (field.name, kind, labels.variable, len(labels.values)))
        return struct(
            *literals, count("*"), count("*") - count(value), n_tagged, *min_max
        )

    tags = set(map(tag_column, df.columns))
    profiles = (
        profile_column(field).cast(f"struct<{_DESCRIPTION_SCHEMA}>")
        for field in df.schema
        if field.name not in tags
    )
    return df.agg(array(*profiles).alias("lines")).select(inline("lines"))


def _cast_to_string(value: Column, field: StructField) -> Column:
    if not isinstance(field.dataType, FractionalType):
        return value.cast("string")
    integer_value = when(
        value % 1 == 0,
        coalesce(value.try_cast("bigint"), value.try_cast("decimal(38, 0)")),
    )
    return coalesce(integer_value.cast("string"), value.cast("string"))
