"""Run the cohort steps on inputs co-partitioned by patient, handling hot keys separately.

The salted plan reshuffles for nearly every step, which only hot keys such as catch-all patient IDs need. Detecting
them up front costs a scan of the IDs, so this pays off when a large result is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from firstdose.functions.names import quoted
from firstdose.operators.joins import find_hot_keys
from firstdose.plans.cohort import Cohort
from firstdose.sources.workspace import materialize, run_concurrently

ROWS_PER_TASK = 500_000


def build_partitioned_by_patient(
    cohort: Cohort,
    build: Callable[[Cohort], DataFrame] = Cohort.table,
    input_names: Sequence[str] = ("visits", "exposures"),
) -> DataFrame:
    """Compute ``build(cohort)`` with the tables in ``input_names`` partitioned by patient.

    Each patient's output must depend only on their own rows in those tables. Regular patients are repartitioned once,
    into enough partitions to bound the size of each, and are not shuffled again. Only hot keys use the salted plan.
    """
    layout = cohort.layout
    spark = cohort.exposures.sparkSession
    tables = {name: layout.numbered(getattr(cohort, name)) for name in input_names}
    ids = reduce(DataFrame.union, (layout.select(df, "id") for df in tables.values()))
    n_rows, hot_keys = run_concurrently(
        spark, [ids.count, lambda: materialize(find_hot_keys(ids, "id").select("id"))]
    )
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * max(1, ceil(n_rows / ROWS_PER_TASK / n_cores))

    def join_hot_keys(how: str) -> dict[str, DataFrame]:
        return {
            name: df.join(broadcast(hot_keys.toDF(layout.id)), layout.id, how)
            for name, df in tables.items()
        }

    def build_unsalted(regular_tables: dict[str, DataFrame]) -> DataFrame:
        partitioned = {
            name: df.repartition(n_partitions, quoted(layout.id))
            for name, df in regular_tables.items()
        }
        return build(replace(cohort, **partitioned, narrowed=True, skewed=False))

    if hot_keys.isEmpty():
        return build_unsalted(tables)
    return build_unsalted(join_hot_keys("left_anti")).union(
        build(replace(cohort, **join_hot_keys("left_semi")))
    )
