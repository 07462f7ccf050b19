"""A snapshot bucketed by patient, so that multiple cohorts can be built without reshuffling the data.

Every step groups or joins by patient, so visits and drug records are stored as Spark tables with matching buckets
and each task processes its bucket independently. Hot keys, such as a catch-all patient id, would skew a bucket,
so they are stored separately and processed with the default salted plan.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from firstdose.functions.labels import codebook_of, with_labels
from firstdose.functions.names import Drugs, quoted
from firstdose.layout import Layout
from firstdose.operators.joins import ROWS_PER_SALT_BUCKET, find_hot_keys
from firstdose.plans.cohort import Cohort, Step
from firstdose.protocol import Protocol
from firstdose.sources.store import StoredTable
from firstdose.sources.workspace import materialize, run_concurrently

_INPUT_TABLES = ("visits", "exposures")


@dataclass(frozen=True)
class BucketedSnapshot:
    """Bucketed visits and exposures under ``path``. The hot key table is committed last and references the data."""

    spark: SparkSession
    path: str

    def store(
        self,
        cohort: Cohort,
        *,
        n_buckets: int | None = None,
        hot_key_threshold: int = ROWS_PER_SALT_BUCKET,
    ) -> None:
        """Replace the snapshot with a cohort's bucketed inputs, using one bucket per shuffle partition by default.

        A patient id is a hot key if its combined visit and drug record count exceeds ``hot_key_threshold``.
        """
        layout = cohort.layout
        snapshot_name = f"snapshot_{uuid4().hex}"
        n_buckets = n_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        input_dfs = {
            input_name: layout.numbered(getattr(cohort, input_name))
            .withColumnRenamed(layout.id, "id")
            .where("id IS NOT NULL")
            for input_name in _INPUT_TABLES
        }
        ids_df = DataFrame.union(*(df.select("id") for df in input_dfs.values()))
        hot_keys_df = materialize(
            find_hot_keys(ids_df, "id", hot_key_threshold).select("id")
        )

        def write_input(input_name: str) -> None:
            df = input_dfs[input_name]
            table_dir = f"{self.path}/{snapshot_name}/{input_name}"
            df.join(broadcast(hot_keys_df), "id", "left_semi").write.parquet(
                f"{table_dir}/heavy"
            )
            regular_df = df.join(broadcast(hot_keys_df), "id", "left_anti").repartition(
                n_buckets, "id"
            )
            writer = regular_df.write.bucketBy(n_buckets, "id").sortBy("id")
            writer.saveAsTable(
                f"{snapshot_name}_{input_name}",
                format="parquet",
                path=f"{table_dir}/ordinary",
            )

        run_concurrently(
            self.spark,
            (partial(write_input, input_name) for input_name in _INPUT_TABLES),
        )
        metadata = {
            "name": snapshot_name,
            "n_buckets": n_buckets,
            "layout": asdict(layout) | {"id": "id"},
        }
        self._heavy_patients().replace(hot_keys_df, built_by=metadata)

    def cohorts(
        self, drugs: Drugs = None, protocol: Protocol = Protocol()
    ) -> tuple[Cohort, Cohort]:
        """Return the cohort of bucketed patients, which needs no shuffle, and the cohort of hot key patients."""
        metadata = self._heavy_patients().built_by()
        if metadata is None:
            raise FileNotFoundError(f"no finished snapshot at {self.path}")
        bucketed_dfs, skewed_dfs = zip(
            *(self._parts(metadata, input_name) for input_name in _INPUT_TABLES),
            strict=True,
        )
        cohort_args = drugs, protocol, Layout(**metadata["layout"])
        return Cohort(*bucketed_dfs, *cohort_args, narrowed=True, skewed=False), Cohort(
            *skewed_dfs, *cohort_args
        )

    def table(
        self,
        drugs: Drugs = None,
        protocol: Protocol = Protocol(),
        steps: Step = Step.ALL,
    ) -> DataFrame:
        """The initiator table of all patients; see ``Cohort.table``."""
        return DataFrame.union(
            *(cohort.table(steps) for cohort in self.cohorts(drugs, protocol))
        )

    def _heavy_patients(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/heavy_patients")

    def _parts(self, metadata: dict, input_name: str) -> tuple[DataFrame, DataFrame]:
        """Read an input's bucketed and hot key rows. Register the table if missing, as bucketing needs the catalog."""
        table_name = f"{metadata['name']}_{input_name}"
        table_dir = f"{self.path}/{metadata['name']}/{input_name}"
        skewed_df = self.spark.read.parquet(f"{table_dir}/heavy")
        if not self.spark.catalog.tableExists(table_name):
            location = f"{table_dir}/ordinary".replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({_schema_to_ddl(skewed_df.schema)}) USING parquet "
                f"CLUSTERED BY (id) SORTED BY (id) INTO {metadata['n_buckets']:d} BUCKETS LOCATION '{location}'"
            )
        return (
            with_labels(self.spark.table(table_name), codebook_of(skewed_df)),
            skewed_df,
        )


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
