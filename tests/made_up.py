"""Synthetic registry tables for tests. They contain no real patients, drugs or notes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from firstdose.layout import MEASURES, REASONS
from firstdose.sources.schemas import SCHEMAS

CATCH_ALL_PATIENT_ID = 999

_DRUG_NAMES_A = [
    *["zelvoratinib", "altrevomab"] * 6,
    *[
        "altrevomab-qxzt",
        "cendrocept (copy 2)",
        "hurvéxomab",
        "HURVÉXOMAB",
        "Zelvoratinib",
        "\tzelvoratinib\xa0",
    ],
    *[
        "altrevomab ",
        "a/b=c%",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "250",
        "",
        " ",
        None,
    ],
]
_DRUG_NAMES_B = [
    *["ondrevel", "écloriva"] * 4,
    " Ondrevel",
    "ÉCLORIVA",
    "ecloriv",
    "ondrvel",
    "tvx",
    "t",
    "xy",
    "other",
    "",
    None,
]
_DRUG_CLASSES = {
    "ondrevel": 250,
    "écloriva": 395,
    "never used": 390,
    "tvx": 100,
    "tv": 100,
    "other": 999,
}
_REASON_CODES = [None, None, None, 0, 1, 5, 10, 13, 18, 99]
_DATE_FORMATS = ["%Y-%m-%d"] * 6 + [
    "%Y/%m/%d",
    " %Y-%m-%d 23:30 UTC",
    "%Y-%m/%d",
    "%m/%d/%Y",
    "%Y-02-30",
    "%Y%m%d",
    "",
]
_ENTRY_TIMES = [
    *[datetime(2020, 5, 1, 12), datetime(2023, 7, 1, 8), datetime(2024, 3, 1, 9)] * 8,
    *[
        datetime(2024, 10, 1),
        datetime(2024, 11, 30, 23, 59, 59),
        datetime(2024, 12, 1),
        datetime(2025, 1, 3),
    ],
]
# Day offsets from initiation at rule thresholds, so that generated dates often hit boundary cases.
_BOUNDARY_DAY_OFFSETS = [
    -184,
    -183,
    -20,
    -5,
    0,
    0,
    5,
    20,
    60,
    90,
    91,
    180,
    186,
    273,
    274,
    275,
    365,
    366,
    457,
    458,
    638,
    639,
    819,
    820,
]


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with a registry table's schema. Omitted nullable columns default to null."""
    records = [
        {"row_no": row_no, "entered_at": datetime(2020, 1, 1), **row}
        for row_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every registry table to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality rows with frequent ties, skewed so that about a third belong to one patient."""
    rng = Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_patient_id() -> int | None:
        return maybe_null(
            CATCH_ALL_PATIENT_ID if rng.random() < 1 / 3 else rng.randint(-2, 70)
        )

    def random_date() -> date | None:
        return maybe_null(
            date(2022, 10, 10)
            + timedelta(
                choice(_BOUNDARY_DAY_OFFSETS)
                + choice([0, 0, 0, 1, rng.randint(-40, 40)])
            )
        )

    def make_visit() -> dict:
        key = {
            "id": random_patient_id(),
            "visitdate": random_date(),
            "indexn": choice([1, 1, 2, None]),
            "index_total": choice([9, 9, 9, None]),
        }
        demographics = {
            "site_id": choice([1, 2, None]),
            "age": maybe_null(choice([30, 49, 50, 64, 65])),
            "sex": choice(["F", "M", "f", None]),
        }
        return (
            key
            | demographics
            | {name: maybe_null(choice([0, 3, 5, 8, 10, 10, 25])) for name in MEASURES}
        )

    def make_exposure() -> dict:
        return {
            "id": random_patient_id(),
            "generic_key": choice(_DRUG_NAMES_A),
            "init_generic": choice([1, 1, 1, 0, 9, None]),
            "generic_start_date": (
                date(1900, 1, 1) if rng.random() < 0.005 else random_date()
            ),
            "generic_stop_date": choice([random_date(), None]),
            "drug_category": choice([250, 250, 390, 390, 100, 380, None]),
        } | {
            name: choice([1, 2, 9, 7, None] if "category" in name else _REASON_CODES)
            for name in REASONS
        }

    def make_visit_with_string_date() -> dict:
        row = make_visit()
        return row | {
            "visitdate": row["visitdate"]
            and row["visitdate"].strftime(choice(_DATE_FORMATS))
        }

    def make_drug_event() -> dict:
        flags = {
            "init": choice([1, 0, None]),
            "st": choice([1, 0, None]),
            "stp": choice([1, 0, None, None]),
        }
        reasons = {f"reason{number}": choice(_REASON_CODES) for number in (1, 2, 3)}
        return (
            {
                "id": random_patient_id(),
                "drugkey": choice(_DRUG_NAMES_B),
                "drugdate": random_date(),
            }
            | flags
            | reasons
        )

    def make_snapshot(row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        rows += rng.choices(rows, k=count // 10)
        row_numbers = rng.sample(range(1, 2 * count), len(rows))
        return [
            row | {"row_no": row_no, "entered_at": choice(_ENTRY_TIMES)}
            for row, row_no in zip(rows, row_numbers, strict=True)
        ]

    def make_legacy_visit(row: dict) -> dict:
        overrides = choice(
            [{}, {}, {"sex": "F "}, {"pt_global": None}, {"visitdate": random_date()}]
        )
        return (
            row
            | overrides
            | {"subject_number": row["id"], "indexn": str(row["indexn"])}
        )

    def make_fix(fix_id: int) -> dict:
        fix_kind = choice(["put", "put", "withdraw", "PUT", None])
        target_row_no = maybe_null(rng.randint(1, 40))
        return make_exposure() | {
            "fix_id": fix_id,
            "fix_kind": fix_kind,
            "row_no": target_row_no,
            "entered_at": choice(_ENTRY_TIMES[-4:]),
        }

    visits = make_snapshot(make_visit, 1100)
    fixes = [make_fix(fix_id) for fix_id in range(90)]
    label_keys = [
        (name, edition)
        for name in (*REASONS, "reason1", "sex", "age", "generic_key")
        for edition in ("current", "legacy")
    ]
    return {
        "visits_a": visits,
        "exposures_a": make_snapshot(make_exposure, 700),
        "exposure_fixes": fixes + rng.choices(fixes, k=15),
        "legacy_visits": [make_legacy_visit(row) for row in rng.choices(visits, k=700)],
        "visits_b": make_snapshot(make_visit_with_string_date, 900),
        "drug_events_b": make_snapshot(make_drug_event, 700),
        "drug_classes": [
            {"drug_name": name, "drug_category": category}
            for name, category in _DRUG_CLASSES.items()
        ],
        "column_labels": [
            {
                "column_name": name,
                "edition": edition,
                "label": choice(["Cause", "Cause", "Cause ", ""]),
            }
            for name, edition in rng.sample(label_keys, 16)
        ],
        "value_labels": [
            {
                "column_name": name,
                "edition": edition,
                "code": code,
                "label": f'it\'s "{code}" \\ é',
            }
            for name, edition in rng.sample(label_keys, 16)
            for code in (-1, 1, 2, 9, 10)
        ],
    }
