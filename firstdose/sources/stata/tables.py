"""Read Stata files into labelled DataFrames, and export DataFrames to Stata atomically."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    greatest,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from firstdose.functions.digests import row_hash, sum_of_hashes
from firstdose.functions.labels import Labels, codebook_of, with_labels
from firstdose.functions.names import quoted
from firstdose.sources.files import HadoopFolder
from firstdose.sources.stata.header import (
    DOUBLE,
    INTEGER_RANGES,
    LONG,
    LONG_TEXT,
    MAX_FIXED_STRING_BYTES,
    StataError,
)
from firstdose.sources.stata.source import (
    DEFAULT_STORAGE,
    FILE_BYTES,
    ROW_NUMBER_COLUMN,
    SPLIT_BYTES,
    TAG_COUNTS_SCHEMA,
    StataSource,
    estimate_rows_per_batch,
    read_file_schema,
    tag_column,
    schema_to_variables,
)
from firstdose.sources.workspace import ship_package
from firstdose.sources.writers import append_with_data_source, batches_by_count

_MIN_SPLIT_BYTES = 1 << 20


def stata_files(spark: SparkSession, path: str) -> list[str]:
    """List the files at ``path``: the file itself, the latest committed export, or else the directory's ``.dta`` files."""
    folder = HadoopFolder(spark, path)
    path, commits = folder.qualified(), HadoopFolder(spark, f"{path}/_commits")
    if folder.is_file():
        return [path]
    commit_files = [name for name in commits.names() if name.endswith(".json")]
    names = (
        json.loads(commits.read_text(commit_files[-1]))["stata_files"]
        if commit_files
        else _list_dta_files(folder)
    )
    if not names:
        raise FileNotFoundError(f"no Stata file or finished export at {path}")
    return [f"{path}/{name}" for name in names]


def read_stata(
    spark: SparkSession,
    path: str,
    *,
    columns: Sequence[str] | None = None,
    tags: bool = False,
    row_numbers: bool = False,
    code_page: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read the ``stata_files`` at ``path``, from any writer, into one DataFrame with variable and value labels.

    All missing value codes become null; ``tags`` adds a ``tag_column`` per numeric variable to distinguish '.a' to
    '.z'. Strings are returned as stored and are never null. ``row_numbers`` adds the file order as ``row_no``, which
    the cohort steps require. Files are split into partitions of about ``split_bytes``, by default small enough to use
    all cores. A truncated or non-Stata file raises ``StataError``.

    Releases 113 to 119 (Stata 8 onwards) are supported and can be mixed in a directory. Before release 118, strings
    and labels use the code page of the machine that wrote them, so these files require an explicit ``code_page``.

    Spark cannot push column pruning down to this source. Pass ``columns`` to avoid decoding other columns and reading
    their long strings (strLs). The selected columns are returned in file order.
    """
    files = stata_files(spark, path)
    schema = read_file_schema(files[0], tags, columns, code_page)
    if row_numbers and ROW_NUMBER_COLUMN not in schema.names:
        schema = schema.add(ROW_NUMBER_COLUMN, "long")
    options = {"code_page": code_page} if code_page else {}
    return _read(
        spark, files, schema, split_bytes, columns=json.dumps(columns), **options
    )


def count_tags(
    spark: SparkSession,
    path: str,
    *,
    code_page: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Count extended missing values ('.a' to '.z') per numeric column in the files that ``read_stata`` reads.

    The result has columns ``column_name`` and ``n_tagged``. Tasks count directly on the raw records, which is much
    cheaper than reading the rows with ``tags``.
    """
    options = {"code_page": code_page} if code_page else {}
    counts_df = _read(
        spark,
        stata_files(spark, path),
        TAG_COUNTS_SCHEMA,
        split_bytes,
        count_tags="true",
        **options,
    )
    return counts_df.groupBy("column_name").agg(F.sum("n_tagged").alias("n_tagged"))


def write_stata(
    df: DataFrame, path: str, *, single_file: bool = False, file_bytes: int = FILE_BYTES
) -> list[str]:
    """Export a labelled DataFrame to Stata, superseding any previous export, and return the file paths.

    Numeric, date, timestamp and string columns are supported. Each file is self-contained with all labels, and sorting
    the files by name gives the original row order. Nulls are written as '.' or the code in the ``tag_column``, and null
    strings as empty strings. The export fails if anything cannot be stored losslessly.

    Files are written to a new directory under ``path`` and read back. The commit file that publishes them is created
    only if their values and labels match the input. ``df`` is evaluated twice, so it should be materialized first. With
    ``single_file``, tasks still encode in parallel, but a single process then concatenates the part files.
    """
    spark, path = df.sparkSession, HadoopFolder(df.sparkSession, path).qualified()
    export_df = with_labels(
        df.select(*map(_cast_for_stata, df.schema)), codebook_of(df)
    )
    schema_to_variables(export_df.schema, {})
    commits = HadoopFolder(spark, f"{path}/_commits")
    version = f"{sum(name.endswith('.json') for name in commits.names()) + 1:09d}"
    export_dir = f"export-{version}-{uuid4().hex[:12]}"
    storage_types, digest = export_df.agg(
        _infer_storage_types(export_df.schema), _build_checksum_expr(export_df.schema)
    ).first()
    options = {
        "storage": json.dumps(storage_types),
        "single_file": single_file,
        "file_bytes": file_bytes,
    }
    with batches_by_count(
        spark,
        estimate_rows_per_batch(schema_to_variables(export_df.schema, storage_types)),
    ):
        append_with_data_source(
            StataSource, export_df, f"{path}/{export_dir}", **options
        )
    relative_paths = [
        f"{export_dir}/{file}"
        for file in _list_dta_files(HadoopFolder(spark, f"{path}/{export_dir}"))
    ]
    files = [f"{path}/{file}" for file in relative_paths]
    unused_tags = set(map(tag_column, export_df.columns)).difference(export_df.columns)
    written_schema = StructType(
        [
            column
            for column in read_file_schema(files[0], True)
            if column.name not in unused_tags
        ]
    )
    _verify_round_trip(export_df, digest, _read(spark, files, written_schema, None))
    commits.create_text(f"{version}.json", json.dumps({"stata_files": relative_paths}))
    return files


def _list_dta_files(folder: HadoopFolder) -> list[str]:
    return [
        name
        for name in folder.names()
        if name.endswith(".dta") and not name.startswith(("_", "."))
    ]


def _read(
    spark: SparkSession,
    files: Sequence[str],
    schema: StructType,
    split_bytes: int | None,
    **options: str,
) -> DataFrame:
    if split_bytes is None:
        bytes_per_core = (
            HadoopFolder(spark, files[0]).size()
            * len(files)
            // spark.sparkContext.defaultParallelism
            + 1
        )
        split_bytes = min(max(bytes_per_core, _MIN_SPLIT_BYTES), SPLIT_BYTES)
    ship_package(spark)
    spark.dataSource.register(StataSource)
    return (
        spark.read.format("stata")
        .schema(schema)
        .load(files=json.dumps(files), split_bytes=split_bytes, **options)
    )


def _cast_for_stata(column: StructField) -> Column:
    """Cast booleans to 0/1, timestamps to session-local time, and decimals to doubles, failing on precision loss."""
    value = col(quoted(column.name))
    data_type = column.dataType
    if isinstance(data_type, DecimalType):
        error = raise_error(
            f"column '{column.name}': the Stata format cannot hold all digits of its values"
        )
        value = when(
            value.cast("double").try_cast(data_type).eqNullSafe(value),
            value.cast("double"),
        ).otherwise(error)
    target_type = {
        BooleanType: "tinyint",
        TimestampType: "timestamp_ntz",
        StringType: "string",
    }.get(type(data_type))
    return (value.cast(target_type) if target_type else value).alias(column.name)


def _infer_storage_types(schema: StructType) -> Column:
    """Build an aggregate that infers string widths and integer storage types, so all files share one schema."""

    def infer_storage_type(column: StructField) -> Column:
        value = col(quoted(column.name))
        if isinstance(column.dataType, StringType):
            width = greatest(F.max(octet_length(value)), lit(1))
            return when(width <= MAX_FIXED_STRING_BYTES, width).otherwise(LONG_TEXT)
        # Wider storage types have lower type codes.
        narrowest_type = max(DEFAULT_STORAGE[column.dataType.simpleString()][0], LONG)
        candidate_types = (
            when(
                count_if(~value.between(valid_range[0], valid_range[-1])) == 0, storage
            )
            for storage, valid_range in INTEGER_RANGES.items()
            if storage <= narrowest_type
        )
        return coalesce(*candidate_types, lit(DOUBLE))

    columns = [
        column
        for column in schema
        if isinstance(column.dataType, StringType | IntegralType)
    ]
    return create_map(
        *(
            expr
            for column in columns
            for expr in (lit(column.name), infer_storage_type(column))
        )
    ).alias("storage")


def _build_checksum_expr(schema: StructType) -> Column:
    """Build an aggregate of the row count and row hash sum, casting to ``schema`` and treating null strings as empty."""
    typed_columns = [
        (col(quoted(column.name)).cast(column.dataType), column.dataType)
        for column in schema
    ]
    hash_expr = row_hash(
        [
            coalesce(value, lit("")) if data_type == StringType() else value
            for value, data_type in typed_columns
        ]
    )
    return struct(count("*"), sum_of_hashes(hash_expr)).alias("digest")


def _verify_round_trip(rows: DataFrame, digest: Row, written_df: DataFrame) -> None:
    """Raise ``StataError`` if the written labels or data differ from the input.

    Rows are compared by checksum to avoid shuffling them. The format treats an empty variable label as no label.
    """
    for name in rows.columns:
        labels = Labels.of(rows, name)
        if Labels.of(written_df, name) != replace(
            labels, variable=labels.variable or None
        ):
            raise StataError(
                f"the labels of column '{name}' were not read back as written"
            )
    (actual_digest,) = written_df.agg(_build_checksum_expr(rows.schema)).first()
    if actual_digest != digest:
        raise StataError(
            f"the {actual_digest[0]} rows that were read back differ from the table's {digest[0]}"
        )
