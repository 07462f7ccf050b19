"""Date parsing, casting and comparison for the formats used by registries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract, replace, trunc, try_to_date
from pyspark.sql.types import DataType, DateType, StringType

# Matches year, month and day with a consistent separator, not followed by another digit.
_DATE_PATTERN = r"^ *(?!0000)[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])"


def parse_day(text: Column) -> Column:
    """Parse dates like ``2020-03-09``, ``2020/3/9`` or ``2020-03-09 14:00 CET``. Return null for anything else."""
    return try_to_date(
        replace(regexp_extract(text, _DATE_PATTERN, 0), lit("/"), lit("-"))
    )


def cast_to_date(column: Column, data_type: DataType) -> Column:
    """Cast a date, string or timestamp to a date. Only timezone-aware timestamps depend on the session time zone."""
    if isinstance(data_type, DateType):
        return column
    return (
        parse_day(column) if isinstance(data_type, StringType) else column.cast("date")
    )


def same_month(left: Column, right: Column) -> Column:
    """Check whether two dates have the same year and month."""
    return trunc(left, "month") == trunc(right, "month")


def entered_before(cutoff_date: date) -> Column:
    """Check whether a row was entered in the registry before 00:00 on ``cutoff_date``."""
    return col("entered_at") < lit(cutoff_date.isoformat()).cast("timestamp_ntz")
