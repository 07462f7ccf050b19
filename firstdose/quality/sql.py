"""DuckDB reference queries that compute the expected audit results for the tests."""

from __future__ import annotations

from firstdose.layout import REASONS
from firstdose.plans.sql import (
    ALL_DRUGS_TABLE_A,
    CAN_BE_BASELINE,
    DEFAULT_WINDOWS,
    IN_MONTH,
    baseline_ctes,
    clean_name_sql,
    expand_template,
    reason_category_sql,
    table_a,
    windows_table_sql,
)
from firstdose.sources.schemas import EXPOSURE_DATA_COLUMNS

_COMPARED_COLUMNS = (
    "index_total",
    "site_id",
    "sex",
    "tender_joints",
    "swollen_joints",
    "pt_global",
)
_KEY_MATCH_STATUSES = ("only_new", "only_production", "ambiguous", "matched")

_VISIT_MATCH_CTES = f"""
old_visits AS (SELECT subject_number AS id, * EXCLUDE (subject_number) FROM legacy_visits),
keys AS (
    SELECT id, visitdate, CASE WHEN o.n IS NULL THEN 'only_new' WHEN n.n IS NULL THEN 'only_production'
        WHEN n.n = 1 AND o.n = 1 THEN 'matched' ELSE 'ambiguous' END AS kind
    FROM (SELECT id, visitdate, count(*) AS n FROM visits_a GROUP BY ALL) n
    FULL JOIN (SELECT id, visitdate, count(*) AS n FROM old_visits GROUP BY ALL) o USING (id, visitdate)
    WHERE id IS NOT NULL AND visitdate IS NOT NULL
),
differing AS (
    FROM (
        SELECT id, visitdate, 'value' AS kind, unnest([{expand_template("'#'", _COMPARED_COLUMNS)}]) AS column_name,
            unnest([{expand_template("n.#::VARCHAR", _COMPARED_COLUMNS)}]) AS new_value,
            unnest([{expand_template("o.#::VARCHAR", _COMPARED_COLUMNS)}]) AS production_value
        FROM keys JOIN visits_a n USING (id, visitdate) JOIN old_visits o USING (id, visitdate)
        WHERE keys.kind = 'matched'
    ) WHERE new_value IS DISTINCT FROM production_value
)"""

VISIT_DIFFERENCES = f"WITH {_VISIT_MATCH_CTES} FROM differing UNION ALL BY NAME FROM keys WHERE kind <> 'matched'"

VISIT_COMPARISON = f"""
WITH {_VISIT_MATCH_CTES},
statuses (column_name, status) AS (VALUES
    {expand_template("('#', 'compared')", _COMPARED_COLUMNS)}, ('indexn', 'type_mismatch'), ('form_version', 'only_production'),
    {expand_template("('#', 'only_new')", ("row_no", "age", "md_global", "pt_pain", "disability", "esr", "note", "entered_at"))}
)
SELECT s.*, if(status = 'compared', (SELECT count(*) FROM differing d WHERE d.column_name = s.column_name), NULL)
    AS n_different,
    (SELECT label FROM column_labels l WHERE l.column_name = s.column_name AND edition = 'current') IS DISTINCT FROM
    (SELECT label FROM column_labels l WHERE l.column_name = s.column_name AND edition = 'legacy') AS label_conflict,
    {expand_template("(SELECT count(*) FROM keys WHERE kind = '#') AS n_#", _KEY_MATCH_STATUSES)}
FROM statuses s
"""

REASON_CROSSTAB = f"""
WITH recoded AS (SELECT reason1, {reason_category_sql("reason1")} AS reason1_3cat FROM drug_events_b)
SELECT a.reason1, b.reason1_3cat, (
    SELECT count(*) FROM recoded r
    WHERE r.reason1 IS NOT DISTINCT FROM a.reason1 AND r.reason1_3cat IS NOT DISTINCT FROM b.reason1_3cat
) AS n_rows
FROM (SELECT DISTINCT reason1 FROM recoded) a, (SELECT DISTINCT reason1_3cat FROM recoded) b
"""

# DuckDB computes edit distance in bytes, so each pair's characters are first mapped to single-byte characters.
UNLISTED_NAMES = f"""
WITH unlisted AS (
    SELECT {clean_name_sql("drugkey")} AS drug, count(*) AS n_rows, count(DISTINCT id) AS n_patients,
        count(*) FILTER (init = 1) AS n_initiations
    FROM drug_events_b WHERE drug <> '' AND drug NOT IN (SELECT drug_name FROM drug_classes) GROUP BY drug
),
pairs AS (
    SELECT drug, drug_name, drug_category, array_to_string(list_distinct(split(drug || drug_name, '')), '') AS letters,
        (SELECT string_agg(chr(n::INT), '') FROM range(1, 128) codes (n)) AS bytes
    FROM unlisted, drug_classes
),
nearest AS (
    SELECT *, levenshtein(translate(drug, letters, bytes), translate(drug_name, letters, bytes)) AS edits
    FROM pairs WHERE edits <= 2 QUALIFY row_number() OVER (PARTITION BY drug ORDER BY edits, drug_name) = 1
)
SELECT unlisted.*, drug_name AS suggested_name, drug_category AS suggested_category FROM unlisted
LEFT JOIN nearest USING (drug)
"""

_UNKNOWN_CODE_PREDICATE = "# IS NOT NULL AND # NOT IN (SELECT code FROM value_labels WHERE column_name = '#' AND edition = 'current')"
_EXPOSURE_RULES = {
    "no_id": "id IS NULL",
    "no_drug": f"coalesce({clean_name_sql('generic_key')}, '') = ''",
    "odd_spelling": f"{clean_name_sql('generic_key')} NOT IN ('', generic_key)",
    "no_start": "generic_start_date IS NULL",
    "stop_before_start": "generic_stop_date < generic_start_date",
    "bad_flag": "coalesce(init_generic, 9) NOT IN (0, 1)",
    "no_category": "drug_category IS NULL",
    "unknown_code": f"true IN ({expand_template(_UNKNOWN_CODE_PREDICATE, ('drug_category', *REASONS))})",
    "repeat": f"row_no NOT IN (SELECT min(row_no) FROM exposures_a GROUP BY {expand_template('#', EXPOSURE_DATA_COLUMNS)})",
}

EXPOSURE_RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT row_no, id, '{name}' AS rule_name FROM exposures_a WHERE {predicate}"
    for name, predicate in _EXPOSURE_RULES.items()
)

SITE_QUALITY_METRICS = """
WITH marked AS (
    SELECT *, id IS NOT NULL AND visitdate IS NOT NULL AS usable, entered_at::DATE - visitdate AS delay,
        row_no > min(row_no) OVER (PARTITION BY id, visitdate, indexn, index_total) AS repeated
    FROM visits_a
)
SELECT site_id, year(entered_at)::INT AS entry_year, count(*) AS n_rows, count(DISTINCT id) AS n_patients,
    count(*) FILTER (NOT usable) AS n_unusable, count(*) FILTER (usable AND repeated) AS n_repeats,
    count(*) FILTER (usable AND NOT repeated AND delay > 60) AS n_late,
    median(delay::DOUBLE) FILTER (usable AND NOT repeated) AS median_delay
FROM marked GROUP BY ALL
"""

DUPLICATE_KEYS = f"""
SELECT id, druggrp, visitdate, count(*) AS n_visits, min(indexn) AS min_indexn, max(indexn) AS max_indexn,
    visitdate = base_visit AS at_baseline
FROM ({ALL_DRUGS_TABLE_A}) GROUP BY ALL HAVING count(*) > 1
"""

ANCHOR_AUDIT = f"""
WITH {baseline_ctes()}
SELECT i.*, base_visit, CASE
    WHEN base_visit = i.init_date THEN 'exact'
    WHEN strftime(base_visit, '%Y-%m') = strftime(i.init_date, '%Y-%m') THEN 'same_month'
    WHEN base_visit IS NOT NULL THEN 'earlier'
    WHEN i.id IN (SELECT id FROM visits) THEN 'out_of_range' ELSE 'no_visits' END AS tier,
    (base_visit - i.init_date)::INT AS offset_days,
    (SELECT count(DISTINCT visitdate) FROM visits v WHERE v.id = i.id AND {CAN_BE_BASELINE}) AS n_candidates
FROM initiations i LEFT JOIN initiators USING (id, druggrp)
"""

BASELINE_CANDIDATES = f"""
WITH {baseline_ctes()},
days AS (
    SELECT DISTINCT i.*, visitdate, (visitdate - init_date)::INT AS offset_days,
        CASE WHEN visitdate = init_date THEN 1 WHEN {IN_MONTH} THEN 2 ELSE 3 END AS tier_no
    FROM initiations i JOIN visits v USING (id) WHERE {CAN_BE_BASELINE}
)
SELECT id, druggrp, init_date,
    (row_number() OVER (PARTITION BY id, druggrp ORDER BY tier_no, abs(offset_days), visitdate DESC))::INT
        AS preference,
    visitdate, ['exact', 'same_month', 'earlier'][tier_no] AS tier, offset_days
FROM days
"""

ATTRITION = f"""
WITH pairs AS (
    SELECT id, generic_key AS druggrp, bool_or(init_generic = 1) AS flagged,
        min(generic_start_date) FILTER (init_generic = 1) AS init_date
    FROM exposures_a WHERE id IS NOT NULL AND generic_key IS NOT NULL GROUP BY ALL
),
seen AS (
    SELECT i.*, count(visitdate) > 0 AS visited, bool_or({CAN_BE_BASELINE}) AS anchored,
        count(DISTINCT fu_grp) AS n_windows
    FROM pairs i LEFT JOIN visits_a v USING (id)
    LEFT JOIN {windows_table_sql()} ON visitdate - init_date BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT druggrp, count(*) AS n_exposed, count(*) FILTER (flagged) AS n_flagged, count(init_date) AS n_dated,
    count(init_date) FILTER (visited) AS n_with_visits, count(*) FILTER (anchored) AS n_anchored,
    count(*) FILTER (anchored AND n_windows > 0) AS n_followed,
        count(*) FILTER (anchored AND n_windows = 4) AS n_complete
FROM seen GROUP BY druggrp
"""

CUTOFF_SENSITIVITY = f"""
WITH {baseline_ctes()},
kinds AS (
    SELECT id, druggrp, cutoff_days, min(init_date - visitdate) FILTER (visitdate < init_date) AS age, CASE
        WHEN bool_or(visitdate = init_date) THEN 'exact' WHEN bool_or({IN_MONTH}) THEN 'same_month'
        WHEN bool_or(init_date - visitdate BETWEEN 1 AND cutoff_days) THEN 'earlier' ELSE 'lost' END AS kind
    FROM initiations i LEFT JOIN visits v USING (id), (VALUES (0), (30), (90), (183), (365)) cutoffs (cutoff_days)
    GROUP BY id, druggrp, cutoff_days
)
SELECT druggrp, cutoff_days, {expand_template("count(*) FILTER (kind = '#') AS n_#", ("exact", "same_month", "earlier", "lost"))},
    avg(age) FILTER (kind = 'earlier') AS mean_earlier_days
FROM kinds GROUP BY ALL
"""

FOLLOWUP_RULES = f"""
WITH stops AS (SELECT *, max(first_stop_date) OVER (PARTITION BY id, druggrp) - init_date AS stop_day
    FROM ({ALL_DRUGS_TABLE_A}))
SELECT id, druggrp, w.fu_grp, visitdate, count(*) OVER (PARTITION BY id, druggrp, w.fu_grp) AS n_candidates,
    fu_days - target_day AS off_target, CASE
    WHEN n_candidates = 1 THEN 'single'
    WHEN stop_day BETWEEN first_day AND last_day
        THEN CASE sign(fu_days - stop_day) WHEN 0 THEN 'on_stop' WHEN 1 THEN 'after_stop' ELSE 'before_stop' END
    WHEN stop_day < first_day THEN 'earliest' ELSE 'nearest' END AS decided_by
FROM stops JOIN {windows_table_sql()} ON fu_days BETWEEN first_day AND last_day QUALIFY stops.fu_grp IS NOT NULL
"""

BOUNDS_IMPACT = f"""
SELECT id, druggrp, fu_grp, d.visitdate AS default_visit, m.visitdate AS monthly_visit
FROM (FROM ({table_a(windows=DEFAULT_WINDOWS)}) WHERE fu_grp IS NOT NULL) d
FULL JOIN (FROM ({ALL_DRUGS_TABLE_A}) WHERE fu_grp IS NOT NULL) m USING (id, druggrp, fu_grp)
WHERE d.visitdate IS DISTINCT FROM m.visitdate
"""

STOP_TIMING = f"""
WITH {baseline_ctes()},
stopped AS (
    SELECT i.*, min(generic_stop_date) AS first_stop_date,
        min(generic_stop_date) FILTER (generic_stop_date >= init_date) AS stop_since_init
    FROM initiators i JOIN drugs d ON d.id = i.id AND generic_key = druggrp AND generic_stop_date IS NOT NULL
    GROUP BY ALL
),
mapped AS (
    SELECT s.* EXCLUDE (base_visit),
        (SELECT min(visitdate) FROM visits v
            WHERE v.id = s.id AND visitdate >= greatest(first_stop_date, base_visit)) AS stop_visit
    FROM stopped s
)
SELECT *, (stop_visit - first_stop_date)::INT AS delay_days,
    CASE WHEN stop_visit IS NULL THEN 'hidden' WHEN first_stop_date < init_date THEN 'before_initiation'
        ELSE 'shown' END AS status
FROM mapped
"""

DUE_LIST = f"""
WITH {baseline_ctes()},
last_rows AS (
    SELECT id, visitdate AS last_visit, site_id FROM visits_a WHERE visitdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY visitdate DESC, row_no DESC) = 1
)
SELECT id, druggrp, fu_grp, init_date + target_day AS due_on, init_date + last_day AS closes_on, last_visit, site_id
FROM initiators i JOIN last_rows USING (id)
JOIN {windows_table_sql()} ON DATE '2025-01-01' - init_date BETWEEN first_day AND last_day
WHERE NOT EXISTS (FROM visits v WHERE v.id = i.id AND visitdate - init_date BETWEEN first_day AND last_day)
"""


def _build_cohort_visit_dates_sql(visits_sql: str) -> str:
    return f"""WITH {baseline_ctes(visits_sql)}
    SELECT id, druggrp, init_date, base_visit, count(*) AS n_visits, list(DISTINCT visitdate) AS days
    FROM initiators JOIN visits USING (id) WHERE visitdate >= base_visit GROUP BY ALL"""


COHORT_RECONCILIATION = f"""
SELECT id, druggrp, init_date, n.base_visit AS new_base_visit, l.base_visit AS legacy_base_visit,
    coalesce(n.n_visits, 0) AS n_new_visits, coalesce(l.n_visits, 0) AS n_legacy_visits,
    coalesce(len(n.days), 0) - coalesce(len(list_intersect(n.days, l.days)), 0) AS n_days_only_new,
    coalesce(len(l.days), 0) - coalesce(len(list_intersect(n.days, l.days)), 0) AS n_days_only_legacy,
    CASE WHEN l.days IS NULL THEN 'only_new' WHEN n.days IS NULL THEN 'only_legacy'
        WHEN n.base_visit <> l.base_visit THEN 'baseline_moved'
        WHEN n.n_visits <> l.n_visits OR list_sort(n.days) <> list_sort(l.days) THEN 'visits_differ'
        ELSE 'same' END AS status
FROM ({_build_cohort_visit_dates_sql("FROM visits_a")}) n
FULL JOIN ({_build_cohort_visit_dates_sql("SELECT *, subject_number AS id, 0 AS row_no FROM legacy_visits")}) l
    USING (id, druggrp, init_date)
"""
