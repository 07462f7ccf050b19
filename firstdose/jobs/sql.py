"""DuckDB reference queries that define the expected output of the scheduled jobs in tests."""

from __future__ import annotations

from firstdose.layout import REASONS
from firstdose.plans.sql import (
    ALL_DRUGS_TABLE_A,
    ALL_DRUGS_TABLE_B,
    DATED_VISITS_B,
    MONTHLY_WINDOWS,
    STUDY_DRUG_TABLE,
    TABLE_COLUMNS,
    expand_template,
    initiator_table,
    table_a,
)
from firstdose.sources.schemas import EXPOSURE_DATA_COLUMNS


def table_labels_sql(edition: str) -> str:
    """The labels that registry A's initiator table carries under an edition of the codebook."""
    return f"""
WITH sources (source) AS (VALUES {expand_template("('#')", REASONS)})
SELECT prefix || source AS column_name, code, label
FROM (VALUES ('base_prev_'), ('stop_')) prefixes (prefix), sources
JOIN value_labels ON value_labels.column_name = source
WHERE edition = '{edition}'
UNION ALL
SELECT 'base_prev_' || source, NULL, label FROM sources JOIN column_labels ON column_name = source
WHERE edition = '{edition}'
UNION ALL
SELECT 'stop_' || source, NULL, 'First stop ' || replace(source, '_', ' ') || ' for initiator, from stop visit forward'
FROM sources
"""


INITIATOR_LABELS = table_labels_sql("current")

SNAPSHOT_INVENTORY = " UNION ALL ".join(
    f"""
SELECT '{registry}' AS registry, '{table}' AS table_name, DATE '{month}-{day}' AS cut_date,
    '{registry}/{month[:4]}/{month}-{day}' AS folder, count(*) AS n_rows, count(DISTINCT id) AS n_patients,
    max(row_no) AS max_row_no
FROM {table} WHERE entered_at < TIMESTAMP '{month}-{day}'
"""
    for registry, day, tables in (
        ("A", "01", ("visits_a", "exposures_a")),
        ("B", "05", ("visits_b", "drug_events_b")),
    )
    for table in tables
    for month in ("2024-11", "2024-12", "2025-01")
)

DELIVERY_STATUS = f"""
SELECT row_no, id, visitdate, indexn, index_total, CASE
    WHEN id IS NULL THEN 'no_id'
    WHEN coalesce(typed, '') = '' THEN 'no_date'
    WHEN visitdate IS NULL THEN 'bad_date'
    WHEN row_no > min(row_no) OVER (PARTITION BY id, visitdate, indexn, index_total) THEN 'repeat'
    ELSE 'accepted' END AS status
FROM ({DATED_VISITS_B})
"""

_ROW_KEY = ("id", "druggrp", "visitdate", "indexn", "index_total")
_VALUE_COLUMNS = sorted(set(TABLE_COLUMNS) - set(_ROW_KEY))


def _change_log_sql(before_sql: str, after_sql: str) -> str:
    return f"""
SELECT {expand_template("coalesce(b.#, a.#) AS #", _ROW_KEY)},
    CASE WHEN b.id IS NULL THEN 'insert' WHEN a.id IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    if(change_kind = 'update', concat_ws(',', {expand_template("if(a.# IS DISTINCT FROM b.#, '#', NULL)", _VALUE_COLUMNS)}), NULL)
        AS changed_columns
FROM ({before_sql}) b
FULL JOIN ({after_sql}) a ON {" AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in _ROW_KEY)}
WHERE changed_columns IS DISTINCT FROM ''
"""


REFRESH_CHANGE_LOG = _change_log_sql(table_a(before="2024-12-01"), ALL_DRUGS_TABLE_A)

_CUTS = ("2024-10-01", "2024-11-01", "2024-12-01", "2025-01-01")
_CUT_TABLES = [
    f"SELECT DATE '{cut}' AS cut_date, * FROM ({table_a('zelvoratinib', before=cut)})"
    for cut in _CUTS
]

BACKFILL_SUMMARY = f"""
WITH cuts (cut_date) AS (VALUES {expand_template("(DATE '#')", _CUTS)}),
cut_rows AS ({" UNION ALL ".join(_CUT_TABLES)}),
counts AS (
    SELECT cut_date, count(id) AS n_rows, count(fu_grp) AS n_followups, count(DISTINCT id) AS n_patients,
        count(DISTINCT id) FILTER (cumstop = 1) AS n_stopped, count(DISTINCT id) FILTER (cumswitch = 1) AS n_switched,
        list_distinct(list(id)) AS ids
    FROM cuts LEFT JOIN cut_rows USING (cut_date) GROUP BY cut_date
)
SELECT * EXCLUDE (ids, earlier),
    if(earlier IS NULL, NULL, len(ids) - len(list_intersect(ids, earlier))) AS n_entered,
    len(earlier) - len(list_intersect(ids, earlier)) AS n_left
FROM (SELECT *, lag(ids) OVER (ORDER BY cut_date) AS earlier FROM counts)
"""

CORRECTED_EXPOSURES = f"""
WITH winners AS (
    FROM exposure_fixes WHERE row_no IS NOT NULL AND fix_kind IN ('put', 'withdraw')
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY entered_at DESC, fix_id DESC) = 1
)
SELECT row_no, {expand_template("#", EXPOSURE_DATA_COLUMNS)}, fix_id FROM winners WHERE fix_kind = 'put'
UNION ALL
SELECT row_no, {expand_template("#", EXPOSURE_DATA_COLUMNS)}, NULL FROM exposures_a ANTI JOIN winners USING (row_no)
"""

_CORRECTED_DRUGS = (
    f"SELECT *, generic_start_date AS switch_date FROM ({CORRECTED_EXPOSURES})"
)

CORRECTION_CHANGE_LOG = _change_log_sql(
    ALL_DRUGS_TABLE_A,
    initiator_table(
        "FROM visits_a", _CORRECTED_DRUGS, "true", "250, 390", MONTHLY_WINDOWS
    ),
)

PUBLISHED_COHORTS = f"""
SELECT druggrp, published_name, count(id) AS n_rows, count(DISTINCT id) AS n_patients,
    min(init_date) AS first_init, max(init_date) AS last_init
FROM (VALUES
    ('zelvoratinib', 'zelvoratinib_base_visit'),
    ('altrevomab-qxzt', 'altrevomab_qxzt_base_visit'),
    ('cendrocept (copy 2)', 'cendrocept__copy_2__base_visit'),
    ('hurvéxomab', 'hurv_xomab_base_visit'),
    ('no such drug', 'no_such_drug_base_visit')
) names (druggrp, published_name)
LEFT JOIN ({ALL_DRUGS_TABLE_A}) USING (druggrp) GROUP BY druggrp, published_name
"""

POOLED_SUMMARY = f"""
WITH pooled AS (
    SELECT *, year(init_date)::INT AS init_year, (registry, id) AS patient, (registry, id, druggrp) AS initiator
    FROM (SELECT 'A' AS registry, * FROM ({ALL_DRUGS_TABLE_A}) UNION ALL SELECT 'B', * FROM ({ALL_DRUGS_TABLE_B}))
)
SELECT registry, init_year, count(DISTINCT patient) AS n_patients, count(DISTINCT initiator) AS n_initiators,
    count(DISTINCT initiator) FILTER (base_prev_generic IS NOT NULL) AS n_with_prior,
    count(DISTINCT initiator) FILTER (cumstop = 1) AS n_stopped,
    count(DISTINCT initiator) FILTER (cumswitch = 1) AS n_switched,
    count(DISTINCT initiator) FILTER (fu_grp = 12) AS n_seen_12
FROM pooled GROUP BY ROLLUP (registry, init_year) HAVING count(*) > 0
"""


def _strict_table_sql(cut: str) -> str:
    where_clause = f"WHERE entered_at < TIMESTAMP '{cut}'"
    drugs_sql = (
        f"SELECT *, generic_start_date AS switch_date FROM exposures_a {where_clause}"
    )
    windows = "(6, 120, 240, 180), (12, 300, 420, 360), (18, 480, 600, 540), (24, 660, 780, 720)"
    table_sql = initiator_table(
        f"FROM visits_a {where_clause}",
        drugs_sql,
        "true",
        "250, 380, 390, 395",
        windows,
        cutoff=90,
    )
    return f"SELECT DATE '{cut}' AS cut_date, * FROM ({table_sql})"


STRICT_PROTOCOL_TABLES = " UNION ALL ".join(
    map(_strict_table_sql, ("2024-11-01", "2024-12-01", "2025-01-01"))
)

_REASON_LABELS = "(SELECT code, label FROM value_labels WHERE column_name = 'reason_1' AND edition = 'current')"

EXPORTED_TABLE = f"""
SELECT t.* REPLACE ({expand_template("coalesce(#, '') AS #", ("base_prev_generic", "switchname"))}),
    earlier.label AS prev_reason_text, stop.label AS stop_reason_text
FROM ({STUDY_DRUG_TABLE}) t
LEFT JOIN {_REASON_LABELS} earlier ON earlier.code = base_prev_reason_1
LEFT JOIN {_REASON_LABELS} stop ON stop.code = stop_reason_1
"""

_HISTORY_CUTS = [
    f"{2022 + month // 12}-{month % 12 + 1:02d}-01" for month in range(1, 37)
]
_BASELINE_FACT_COLUMNS = ("init_date", "base_visit", "base_prev_generic")
_OUTCOME_FACT_COLUMNS = (
    "first_stop_date",
    "stop_reason_1",
    "switchname",
    "switch_start_date",
)
_FACT_COLUMNS_SQL = expand_template("#", _BASELINE_FACT_COLUMNS + _OUTCOME_FACT_COLUMNS)


def _cut_state_sql(cut: str) -> str:
    return f"""
SELECT id, druggrp, {expand_template("#", _BASELINE_FACT_COLUMNS)}, {expand_template("max(#) AS #", _OUTCOME_FACT_COLUMNS)}
FROM ({table_a(before=cut)}) GROUP BY ALL
"""


_CUT_STATES = " UNION ALL ".join(
    f"SELECT {n} AS cut, * FROM ({_cut_state_sql(cut)})"
    for n, cut in enumerate(_HISTORY_CUTS, 1)
)

REVISION_HISTORY = f"""
WITH states AS (
    SELECT *, cut - row_number() OVER (PARTITION BY id, druggrp, {_FACT_COLUMNS_SQL} ORDER BY cut) AS run FROM ({_CUT_STATES})
)
SELECT id, druggrp, (row_number() OVER (PARTITION BY id, druggrp ORDER BY min(cut)))::INT AS version_no,
    {_HISTORY_CUTS}[min(cut)]::DATE AS valid_from, {_HISTORY_CUTS}[max(cut) + 1]::DATE AS valid_to, {_FACT_COLUMNS_SQL}
FROM states GROUP BY id, druggrp, run, {_FACT_COLUMNS_SQL}
"""


def _restatement_sql(cut: str) -> str:
    def any_changed_sql(*names: str) -> str:
        return f"was.id = latest.id AND ({' OR '.join(f'was.{name} IS DISTINCT FROM latest.{name}' for name in names)})"

    return f"""
SELECT DATE '{cut}' AS cut_date, druggrp, count(was.id) AS n_reported,
    count(*) FILTER (latest.id IS NULL) AS n_withdrawn,
    count(*) FILTER (was.id IS NULL) AS n_missed,
    count(*) FILTER ({any_changed_sql("init_date", "base_visit")}) AS n_baseline_revised,
    count(*) FILTER ({any_changed_sql("base_prev_generic")}) AS n_prior_revised,
    count(was.first_stop_date) FILTER ({any_changed_sql("first_stop_date", "stop_reason_1")}) AS n_stop_revised,
    count(was.switchname) FILTER ({any_changed_sql("switchname", "switch_start_date")}) AS n_switch_revised,
    count(was.id) FILTER (was.first_stop_date IS NULL AND latest.first_stop_date < '{cut}') AS n_stop_missed
FROM ({_cut_state_sql(cut)}) was FULL JOIN ({_cut_state_sql(_HISTORY_CUTS[-1])}) latest USING (id, druggrp)
WHERE was.id IS NOT NULL OR latest.init_date < '{cut}'
GROUP BY druggrp
"""


RESTATED_REPORTS = " UNION ALL ".join(
    map(_restatement_sql, ("2023-01-01", "2024-01-01", "2024-10-01"))
)
