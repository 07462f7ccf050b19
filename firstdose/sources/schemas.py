"""Declared schemas for the registry source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from firstdose.layout import MEASURES, REASONS, SchemaError

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_EXPOSURE_COLUMN_TYPES = {
    "id": _LONG,
    "generic_key": _TEXT,
    "init_generic": _INT,
    "generic_start_date": _DATE,
    "generic_stop_date": _DATE,
    "drug_category": _INT,
    **dict.fromkeys(REASONS, _INT),
}
EXPOSURE_DATA_COLUMNS = tuple(_EXPOSURE_COLUMN_TYPES)

SCHEMAS = {
    "visits_a": _build_schema(
        row_no=_LONG,
        id=_LONG,
        visitdate=_DATE,
        indexn=_INT,
        index_total=_INT,
        site_id=_LONG,
        age=_INT,
        sex=_TEXT,
        **dict.fromkeys(MEASURES, _INT),
        note=_TEXT,
        entered_at=_TIME,
    ),
    "exposures_a": _build_schema(
        row_no=_LONG, **_EXPOSURE_COLUMN_TYPES, entered_at=_TIME
    ),
    "exposure_fixes": _build_schema(
        fix_id=_LONG,
        fix_kind=_TEXT,
        row_no=_LONG,
        **_EXPOSURE_COLUMN_TYPES,
        entered_at=_TIME,
    ),
    "legacy_visits": _build_schema(
        subject_number=_LONG,
        visitdate=_DATE,
        indexn=_TEXT,
        index_total=_INT,
        site_id=_LONG,
        sex=_TEXT,
        tender_joints=_INT,
        swollen_joints=_INT,
        pt_global=_INT,
        form_version=_INT,
    ),
    "visits_b": _build_schema(
        row_no=_LONG,
        id=_LONG,
        visitdate=_TEXT,
        indexn=_INT,
        index_total=_INT,
        site_id=_LONG,
        note=_TEXT,
        entered_at=_TIME,
    ),
    "drug_events_b": _build_schema(
        row_no=_LONG,
        id=_LONG,
        drugkey=_TEXT,
        init=_INT,
        drugdate=_DATE,
        st=_INT,
        stp=_INT,
        reason1=_INT,
        reason2=_INT,
        reason3=_INT,
        entered_at=_TIME,
    ),
    "drug_classes": _build_schema(drug_name=_TEXT, drug_category=_INT),
    "column_labels": _build_schema(column_name=_TEXT, edition=_TEXT, label=_TEXT),
    "value_labels": _build_schema(
        column_name=_TEXT, edition=_TEXT, code=_INT, label=_TEXT
    ),
}

# Tables whose row_no reflects their own storage order.
SNAPSHOT_TABLES = ("visits_a", "exposures_a", "visits_b", "drug_events_b")

# Manually maintained and shared across all data cuts; their size is independent of the patient count.
LOOKUP_TABLES = ("drug_classes", "column_labels", "value_labels")


def validate_schema(schema: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` listing any missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in schema}
    errors = []
    for field in SCHEMAS[table_name]:
        if field.name not in actual_types:
            errors.append(f"column '{field.name}' is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column '{field.name}' is {actual}, not {expected}")
    if errors:
        raise SchemaError(
            f"{table_name} does not match its declared schema: {'; '.join(errors)}"
        )
