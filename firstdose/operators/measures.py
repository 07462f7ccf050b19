"""Step 6: add the values recorded at the baseline visit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firstdose.operators.visits import latest_record_per_day


def with_baseline_values(
    initiators: DataFrame,
    visits: DataFrame,
    columns: Sequence[str],
    prefix: str = "base_",
) -> DataFrame:
    """Add ``columns`` from the patient's latest record on ``base_visit``, with prefixed names and unchanged values.

    Call this with one row per initiator, before fanning out to visits, since those rows would all share one join key.
    """
    renames = {"visitdate": "base_visit"} | {name: prefix + name for name in columns}
    return initiators.join(
        latest_record_per_day(visits, columns).withColumnsRenamed(renames),
        ["id", "base_visit"],
        "left",
    )
