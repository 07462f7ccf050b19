"""DuckDB reference queries for tests: the expected contents of each live table after all input is processed."""

from __future__ import annotations

from firstdose.layout import MEASURES
from firstdose.plans.sql import (
    baseline_ctes,
    clean_name_sql,
    expand_template,
    reason_category_sql,
)

BASELINE_ANCHORS = f"WITH {baseline_ctes()} FROM initiators"

CURRENT_VISITS = f"""
SELECT id, visitdate, indexn, index_total, count(*) OVER copies AS n_copies, min(row_no) OVER copies AS first_row_no,
    site_id, {expand_template("#", MEASURES)}
FROM visits_a WHERE id IS NOT NULL AND visitdate IS NOT NULL
WINDOW copies AS (PARTITION BY id, visitdate, indexn, index_total) QUALIFY row_no = max(row_no) OVER copies
"""

STOP_VISITS = """
SELECT id, generic_key, generic_stop_date AS first_stop_date, reason_1 AS stop_reason_1,
    reason_1_category AS stop_reason_1_category,
    (SELECT min(visitdate) FROM visits_a v WHERE v.id = e.id AND visitdate >= generic_stop_date) AS stop_visit
FROM exposures_a e WHERE id IS NOT NULL AND generic_key IS NOT NULL AND generic_stop_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, generic_key ORDER BY generic_stop_date, row_no) = 1
"""

MONTHLY_STOPS = f"""
WITH stops AS (
    SELECT {clean_name_sql("drugkey")} AS drug_name, drugdate, {reason_category_sql("reason1")} AS kind FROM drug_events_b
    WHERE stp IS NOT NULL AND id IS NOT NULL AND drugkey IS NOT NULL AND drugdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, drug_name, drugdate ORDER BY row_no) = 1
)
SELECT date_trunc('month', drugdate)::DATE AS month_start, coalesce(drug_category, 999) AS drug_category,
    count(*) AS n_stops,
    count(*) FILTER (kind = 1) AS n_effectiveness, count(*) FILTER (kind = 2) AS n_safety,
    count(*) FILTER (kind = 9) AS n_other, count(*) FILTER (kind IS NULL) AS n_unknown
FROM stops LEFT JOIN drug_classes USING (drug_name) GROUP BY 1, 2
"""

FOLLOWUP_SPELLS = """
WITH days AS (SELECT DISTINCT id, visitdate FROM visits_a WHERE id IS NOT NULL AND visitdate IS NOT NULL),
gaps AS (SELECT *, visitdate - lag(visitdate) OVER (PARTITION BY id ORDER BY visitdate) AS gap FROM days)
SELECT id, min(visitdate) AS first_visit, max(visitdate) AS last_visit, count(*) AS n_visit_days,
    DATE '2025-01-01' - last_visit > 365 AS lapsed
FROM (SELECT *, count(*) FILTER (gap > 365) OVER (PARTITION BY id ORDER BY visitdate) AS spell FROM gaps)
GROUP BY id, spell
"""
