"""Merge the clinics' corrections and withdrawals into the stored exposures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct

from firstdose.sources.schemas import validate_schema
from firstdose.sources.store import StoredTable
from firstdose.sources.workspace import materialize, run_concurrently


class CorrectedExposures:
    """A copy of the exposures, stored in ``folder``, that batches of fixes are merged into.

    Attributes:
        exposures: the corrected records; ``fix_id`` identifies the fix that last wrote each row.
        applied: the latest fix for each row, including withdrawals. Prevents a late-arriving older fix
            from overwriting a newer one.
        quarantine: deduplicated fixes with a null ``row_no`` or an invalid ``fix_kind``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.exposures = StoredTable(spark, f"{folder}/exposures")
        self.applied = StoredTable(spark, f"{folder}/applied_fixes")
        self.quarantine = StoredTable(spark, f"{folder}/quarantined_fixes")

    def start_from(self, exposures_df: DataFrame) -> None:
        """Initialise the table with the uncorrected records. Each snapshot needs its own folder."""
        if self.applied.exists():
            raise FileExistsError(
                f"{self.exposures.path} already has corrections; use a new folder for a new snapshot"
            )
        self.exposures.replace(
            exposures_df.withColumn("fix_id", lit(None).cast("bigint"))
        )

    def merge(self, fixes_df: DataFrame) -> None:
        """Merge a batch of fixes, keeping the latest fix per row across all batches. Ties go to the highest ``fix_id``.

        The exposures are updated last, in a single commit, so an interrupted merge is safe to retry.
        """
        validate_schema(fixes_df.schema, "exposure_fixes")
        is_valid = (
            isnotnull("row_no")
            & isnotnull("fix_kind")
            & col("fix_kind").isin("put", "withdraw")
        )
        candidates_df = fixes_df.where(is_valid)
        if self.applied.exists():
            affected_keys_df = candidates_df.select("row_no").distinct()
            candidates_df = candidates_df.unionByName(
                self.applied.read().join(affected_keys_df, "row_no", "left_semi")
            )
        latest_fix = max_by(struct("*"), struct("entered_at", "fix_id"))
        latest_df = materialize(
            candidates_df.groupBy("row_no").agg(latest_fix.alias("fix")).select("fix.*")
        )

        run_concurrently(
            fixes_df.sparkSession,
            [
                partial(self.applied.upsert, latest_df, ["row_no"]),
                partial(
                    self.quarantine.upsert,
                    fixes_df.where(~is_valid).distinct(),
                    ["fix_id"],
                ),
            ],
        )
        is_withdrawn = col("fix_kind") == "withdraw"
        self.exposures.upsert(
            latest_df.where(~is_withdrawn).drop("fix_kind"),
            ["row_no"],
            remove=latest_df.where(is_withdrawn),
        )

    def touched_patients(self, uncorrected_df: DataFrame) -> DataFrame:
        """Return the old and new patient IDs of corrected rows. These patients' cohort rows may have changed."""
        applied_df = self.applied.read()
        return (
            uncorrected_df.join(applied_df, "row_no", "left_semi")
            .select("id")
            .union(applied_df.select("id"))
        )
