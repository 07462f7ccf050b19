"""Reference DuckDB SQL queries that compute the expected report results for the tests."""

from __future__ import annotations

from firstdose.layout import MEASURES
from firstdose.plans.sql import (
    ALL_DRUGS_TABLE_A,
    BASELINE_COVARIATES,
    BEST_BASELINE,
    CAN_BE_BASELINE,
    baseline_ctes,
    clean_name_sql,
    expand_template,
    windows_table_sql,
    with_measures,
)

_LAST_VISIT_COLUMNS = (
    "first_stop_date",
    "stop_reason_1",
    "stop_reason_1_category",
    "switchname",
    "switch_start_date",
)

INITIATOR_SUMMARY = f"""
SELECT id, druggrp, init_date, base_visit, base_prev_generic, base_prev_reason_1_category, count(*) AS n_visits,
    max(visitdate) AS last_visit, {expand_template("last(# ORDER BY visitdate) AS #", _LAST_VISIT_COLUMNS)},
    {expand_template("max(visitdate) FILTER (fu_grp = #) AS fu#_date", ("6", "12", "18", "24"))}
FROM ({ALL_DRUGS_TABLE_A}) GROUP BY ALL
"""

FOLLOWUP_MEASURES = with_measures(
    f"FROM ({ALL_DRUGS_TABLE_A}) WHERE fu_grp IS NOT NULL"
)


def _build_response_sql(
    percent: int, other_measures: tuple[str, ...], min_improved: int
) -> str:
    improved_template = f"if(base_# > 0 AND 100 * (base_#::BIGINT - #) >= {percent} * base_#::BIGINT, 1, 0)"
    return f"""CASE WHEN list_count([{expand_template("#, base_#", MEASURES[:2])}]) = 4 THEN
    (list_sum([{expand_template(improved_template, MEASURES[:2])}]) = 2 AND list_sum([{expand_template(improved_template, other_measures)}]) >= {min_improved})::INT END"""


RESPONSES = f"""
SELECT id, druggrp, fu_grp, visitdate,
    {", ".join(f"{_build_response_sql(percent, MEASURES[2:], 3)} AS acr{percent}" for percent in (20, 50, 70))},
    {", ".join(f"{_build_response_sql(percent, MEASURES[2:-1], 2)} AS macr{percent}" for percent in (20, 50, 70))}
FROM ({FOLLOWUP_MEASURES})
"""

CHARACTERISTICS = f"""
SELECT druggrp, measure, count(x) AS n_present, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS sd,
    {expand_template("quantile_cont(x::DOUBLE, 0.#) AS p#", ("25", "50", "75"))}
FROM ({BASELINE_COVARIATES}) UNPIVOT INCLUDE NULLS (x FOR measure IN (age, n_prior_drugs, {expand_template("#", MEASURES)}))
GROUP BY ALL
"""

COMPLETENESS = f"""
WITH all_rows AS ({ALL_DRUGS_TABLE_A}),
time_points AS (SELECT DISTINCT id, druggrp, w.fu_grp, init_date + last_day < DATE '2025-01-01' AS due
    FROM all_rows, {windows_table_sql()})
SELECT druggrp, fu_grp, count(*) AS n_initiators, count(*) FILTER (due) AS n_due,
    count(visitdate) FILTER (due) AS n_seen,
    count(*) FILTER (due AND cumstop = 0) AS n_on_drug, count(*) FILTER (due AND cumswitch = 1) AS n_switched,
    n_seen / nullif(n_due, 0) AS seen_share, n_on_drug / nullif(n_seen, 0) AS on_drug_share
FROM time_points LEFT JOIN all_rows USING (id, druggrp, fu_grp) GROUP BY druggrp, fu_grp
"""

_OBSERVATION_PERIODS = f"""
WITH {baseline_ctes()},
first_stops AS (
    SELECT generic_key AS druggrp, * FROM drugs WHERE generic_stop_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, generic_key ORDER BY generic_stop_date, row_no) = 1
)
SELECT id, druggrp, init_date, reason_1, reason_2, reason_3, reason_1_category,
    coalesce(generic_stop_date <= last_visit, false) AS stopped,
        (if(stopped, generic_stop_date, last_visit) - init_date)::INT AS days
FROM initiators JOIN (SELECT id, max(visitdate) AS last_visit FROM visits GROUP BY id) USING (id)
LEFT JOIN first_stops USING (id, druggrp)
"""

TIME_ON_DRUG = f"FROM ({_OBSERVATION_PERIODS}) WHERE days >= 0"

STOP_REASONS = f"""
WITH stoppers AS (SELECT *, count(*) OVER (PARTITION BY druggrp) AS n_stopped FROM ({_OBSERVATION_PERIODS}) WHERE stopped),
given AS (SELECT DISTINCT *, unnest([reason_1, reason_2, reason_3]) AS reason FROM stoppers)
SELECT druggrp, reason, label, count(*) AS n_initiators, count(*) / n_stopped AS stop_share
FROM given LEFT JOIN value_labels ON code = reason AND column_name = 'reason_1' AND edition = 'current'
WHERE reason IS NOT NULL OR coalesce(reason_1, reason_2, reason_3) IS NULL GROUP BY druggrp, reason, label, n_stopped
"""

SWITCH_MATRIX = f"""
SELECT from_drug, to_drug, count(*) AS n_initiators,
    count(*) / sum(count(*)) OVER (PARTITION BY from_drug) AS from_share,
    avg(switch_start_date - first_stop_date) AS mean_gap_days
FROM (SELECT *, {clean_name_sql("druggrp")} AS from_drug, {clean_name_sql("switchname")} AS to_drug FROM ({INITIATOR_SUMMARY}))
WHERE first_stop_date IS NOT NULL GROUP BY from_drug, to_drug
"""

PRIOR_FLOWS = f"""
SELECT druggrp, {clean_name_sql("base_prev_generic")} AS prior_drug, base_prev_reason_1_category AS prior_category,
    count(*) AS n_initiators, count(first_stop_date) AS n_stopped,
    count(*) FILTER (stop_reason_1_category = base_prev_reason_1_category) AS n_same_category
FROM ({INITIATOR_SUMMARY}) GROUP BY ALL
"""

SURVIVAL_CURVE = f"""
WITH times AS ({TIME_ON_DRUG}),
stop_days AS (
    SELECT druggrp, days AS stop_day,
        (SELECT count(*) FROM times r WHERE r.druggrp = t.druggrp AND r.days >= t.days) AS n_at_risk,
        count(*) AS n_stops
    FROM times t WHERE stopped GROUP BY druggrp, days
)
SELECT *, product(1 - n_stops / n_at_risk) OVER so_far AS survival,
    if(survival = 0, NULL, survival * sqrt(sum(n_stops / nullif(n_at_risk * (n_at_risk - n_stops), 0)) OVER so_far))
        AS std_error
FROM stop_days WINDOW so_far AS (PARTITION BY druggrp ORDER BY stop_day)
"""

CAUSE_INCIDENCE = f"""
WITH times AS ({TIME_ON_DRUG}),
shares AS (
    SELECT druggrp, stop_day AS days,
        lag(survival, 1, 1) OVER (PARTITION BY druggrp ORDER BY stop_day) / n_at_risk AS share
    FROM ({SURVIVAL_CURVE})
),
stops AS (
    SELECT druggrp, days, share,
        CASE WHEN reason_1_category IS NULL THEN 'unknown' WHEN reason_1_category = 1 THEN 'effectiveness'
        WHEN reason_1_category = 2 THEN 'safety' ELSE 'other' END AS cause
    FROM times JOIN shares USING (druggrp, days) WHERE stopped
),
cells AS (
    FROM (SELECT DISTINCT druggrp FROM times), unnest(['effectiveness', 'safety', 'other', 'unknown']) causes (cause),
        unnest([183, 365, 548, 730]) horizons (horizon_days)
)
SELECT c.*, count(share) AS n_stops, coalesce(sum(share), 0) AS incidence
FROM cells c LEFT JOIN stops s ON s.druggrp = c.druggrp AND s.cause = c.cause AND days <= horizon_days GROUP BY ALL
"""

STOP_RATES = f"""
SELECT druggrp, init_year, count(*) AS n_initiators, count(*) FILTER (stopped) AS n_stops,
    sum(days)::DOUBLE / 365.25 AS person_years, 100 * n_stops / nullif(person_years, 0) AS rate
FROM (SELECT *, year(init_date)::INT AS init_year FROM ({TIME_ON_DRUG})) GROUP BY ROLLUP (druggrp, init_year)
HAVING count(*) > 0
"""

ALL_INITIATIONS = f"""
WITH starts AS (
    SELECT DISTINCT id, generic_key AS druggrp, generic_start_date AS init_date FROM exposures_a
    WHERE init_generic = 1 AND id IS NOT NULL AND generic_key IS NOT NULL AND generic_start_date IS NOT NULL
),
dated AS (
    SELECT *, (SELECT {BEST_BASELINE} FROM visits_a v WHERE v.id = i.id AND {CAN_BE_BASELINE}) AS base_visit, (
        SELECT min(generic_stop_date) FROM exposures_a e
        WHERE e.id = i.id AND generic_key = druggrp AND generic_start_date = init_date
            AND generic_stop_date >= init_date
    ) AS stop_date
    FROM starts i
)
SELECT id, druggrp, (row_number() OVER in_order)::INT AS initiation_no, init_date, base_visit, stop_date,
    (init_date - lag(stop_date) OVER in_order)::INT AS days_off
FROM dated WINDOW in_order AS (PARTITION BY id, druggrp ORDER BY init_date)
"""


def _build_courses_sql(predicate: str = "true") -> str:
    return f"""
SELECT id, {clean_name_sql("generic_key")} AS drug, generic_start_date AS start_date,
    min(generic_stop_date) FILTER (generic_stop_date >= generic_start_date) AS stop_date,
        list(drug_category) AS categories
FROM exposures_a WHERE id IS NOT NULL AND drug <> '' AND generic_start_date IS NOT NULL AND {predicate} GROUP BY ALL
"""


_ELIGIBLE_COURSES = _build_courses_sql("drug_category IN (250, 390)")

SWITCH_CHAINS = f"""
WITH RECURSIVE courses AS ({_ELIGIBLE_COURSES}),
links AS (
    SELECT a.drug AS after_drug, a.start_date AS after_start, b.* FROM courses a JOIN courses b
        ON a.id = b.id AND a.drug <> b.drug AND b.start_date >= a.stop_date AND b.start_date > a.start_date
    QUALIFY row_number() OVER (PARTITION BY a.id, a.drug, a.start_date ORDER BY b.start_date, b.drug) = 1
),
chain AS (
    (SELECT id, 1 AS step_no, drug, start_date, stop_date FROM courses
     QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_date, drug) = 1)
    UNION ALL
    SELECT l.id, step_no + 1, l.drug, l.start_date, l.stop_date
    FROM chain c JOIN links l ON l.id = c.id AND after_drug = c.drug AND after_start = c.start_date
)
FROM chain
"""

THERAPY_LINES = f"""
SELECT id, (row_number() OVER in_order)::INT AS line_no, drug, first_start, lag(drug) OVER in_order AS previous_drug,
    (first_start - lag(first_start) OVER in_order)::INT AS days_since_previous
FROM (SELECT id, drug, min(start_date) AS first_start FROM ({_ELIGIBLE_COURSES}) GROUP BY ALL)
WINDOW in_order AS (PARTITION BY id ORDER BY first_start, drug)
"""

TOP_SEQUENCES = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, drug_sequence))::INT AS place, drug_sequence, count(*) AS n_patients,
    count(*) / sum(count(*)) OVER () AS patient_share
FROM (SELECT string_agg(drug, ' > ' ORDER BY line_no) AS drug_sequence FROM ({THERAPY_LINES}) GROUP BY id
    HAVING count(*) > 1)
GROUP BY drug_sequence QUALIFY place <= 50
"""

TREATMENT_EPISODES = f"""
WITH courses AS ({_build_courses_sql()}),
marked AS (
    SELECT *, NOT EXISTS (
        FROM courses e WHERE e.id = c.id AND e.drug = c.drug AND e.start_date < c.start_date
            AND (e.stop_date IS NULL OR c.start_date - e.stop_date <= 60)
    ) AS begins
    FROM courses c
)
SELECT id, drug, episode_no, min(start_date) AS start_date,
    if(count(stop_date) = count(*), max(stop_date), NULL) AS stop_date,
    count(*) AS n_courses
FROM (SELECT *, (sum(begins::INT) OVER (PARTITION BY id, drug ORDER BY start_date))::INT AS episode_no FROM marked)
GROUP BY ALL
"""

EVENT_EPISODES = f"""
WITH RECURSIVE days AS (
    SELECT id, drug, drugdate, count(st) > 0 AS starts, count(stp) > 0 AS stops,
        first(reason1 ORDER BY row_no) FILTER (stp IS NOT NULL) AS reason,
        row_number() OVER (PARTITION BY id, drug ORDER BY drugdate) AS n
    FROM (SELECT *, {clean_name_sql("drugkey")} AS drug FROM drug_events_b)
    WHERE id IS NOT NULL AND drugdate IS NOT NULL AND drug <> '' GROUP BY id, drug, drugdate
),
walk AS (
    SELECT DISTINCT id, drug, 0::BIGINT AS n, NULL::DATE AS start_date, NULL::DATE AS stop_date, NULL::INT AS reason,
        false AS running
    FROM days
    UNION ALL
    SELECT d.id, d.drug, d.n, CASE WHEN running THEN start_date WHEN starts THEN drugdate END,
        if(stops AND running <> starts, drugdate, NULL), if(stops AND running <> starts, d.reason, NULL),
        if(starts = stops, running, starts)
    FROM walk w JOIN days d ON d.id = w.id AND d.drug = w.drug AND d.n = w.n + 1
)
SELECT id, drug, start_date, max(stop_date) AS stop_date, max(reason) AS stop_reason FROM walk
WHERE start_date IS NOT NULL GROUP BY ALL
"""

ACTIVE_DRUGS = f"""
SELECT v.id, visitdate, count(DISTINCT drug)::INT AS n_drugs, string_agg(DISTINCT drug, '|' ORDER BY drug) AS drugs,
    coalesce(bool_or(list_has_any(categories, [100])), false) AS on_conventional,
    coalesce(bool_or(list_has_any(categories, [250, 390])), false) AS on_eligible
FROM (SELECT DISTINCT id, visitdate FROM visits_a WHERE id IS NOT NULL AND visitdate IS NOT NULL) v
LEFT JOIN ({_build_courses_sql()}) c ON c.id = v.id AND start_date <= visitdate
    AND coalesce(stop_date, DATE 'infinity') > visitdate
GROUP BY ALL
"""

MONTHLY_USE = f"""
SELECT drug, month_start, count(DISTINCT id) AS n_patients,
    count(DISTINCT id) FILTER (start_date >= month_start) AS n_starting,
    count(DISTINCT id) FILTER (stop_date <= last_day(month_start)) AS n_stopping
FROM (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month_start)
JOIN ({_build_courses_sql()}) ON start_date <= last_day(month_start) AND coalesce(stop_date, DATE 'infinity') >= month_start
GROUP BY ALL
"""

# The exact values that the two sketch reports estimate.
EXACT_PATIENT_COUNTS = f"""
SELECT drug, start_year, count(*) AS n_records, count(DISTINCT id) AS n_patients
FROM (SELECT *, {clean_name_sql("generic_key")} AS drug, year(generic_start_date) AS start_year FROM exposures_a)
WHERE init_generic = 1 AND id IS NOT NULL AND drug IS NOT NULL AND start_year IS NOT NULL
GROUP BY CUBE (drug, start_year) HAVING count(*) > 0
"""

EXACT_OVERLAP = f"""
WITH members AS (
    SELECT drug, list(DISTINCT id) AS ids FROM ({_build_courses_sql("init_generic = 1 AND drug_category IN (250, 390)")})
    GROUP BY drug
)
SELECT a.drug AS drug_a, b.drug AS drug_b, list_unique(a.ids || b.ids) AS n_either,
    len(list_intersect(a.ids, b.ids)) AS n_both
FROM members a JOIN members b ON a.drug < b.drug
"""
