"""Helpers for comparing DataFrames with each other and with DuckDB SQL, and for simulating job failures."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from firstdose.sources.files import HadoopFolder
from firstdose.sources.schemas import SCHEMAS


def parse_date(text: str | None, offset_days: int = 0) -> date | None:
    """Parse an ISO date and add ``offset_days``. Return None if ``text`` is None."""
    return None if text is None else date.fromisoformat(text) + timedelta(offset_days)


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(name)
        return pa.table(conn.sql(query))


def run_sql_to_pandas(query: str, folder: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(query, folder).to_pandas()


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return a table's rows as tuples, sorted with nulls last."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> int:
    """Assert equal column names, types and rows (in any order, with float tolerance); return the row count."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_types, expected_types = (
        [(column.name, column.type) for column in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_types == expected_types
    ), f"columns differ: {set(actual_types) ^ set(expected_types) or 'in their order'}"
    actual_counts = Counter(to_sorted_tuples(actual))
    expected_counts = Counter(to_sorted_tuples(expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    message = f"{len(extra)} unexpected rows like {extra[:3]}; {len(missing)} missing rows like {missing[:3]}"
    assert len(extra) == len(missing), message
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return actual.num_rows


def assert_matches_sql(actual: DataFrame, query: str, folder: str) -> int:
    """Assert that ``actual`` equals the result of a DuckDB query; return the row count."""
    return assert_tables_equal(actual, run_sql(query, folder))


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def interrupted_commit(path_substring: str) -> Iterator[None]:
    """Fail commits to stored tables whose path contains ``path_substring``, after the data files are written."""
    original_create_text = HadoopFolder.create_text

    def create_or_fail(folder: HadoopFolder, name: str, text: str) -> None:
        if path_substring in folder.path:
            raise SimulatedJobFailure(folder.path)
        original_create_text(folder, name, text)

    with patch.object(HadoopFolder, "create_text", create_or_fail):
        yield


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
