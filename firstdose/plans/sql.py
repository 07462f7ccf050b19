"""DuckDB SQL reference implementation of the cohort rules, used by the tests to verify the Spark plans.

The queries join each initiator to all of its candidate rows and then select one. This does not scale, but it
follows each rule as specified and shares no optimizations with the Spark plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from firstdose.layout import MEASURES, REASONS

DEFAULT_WINDOWS = (
    "(6, 91, 274, 183), (12, 275, 457, 365), (18, 458, 638, 548), (24, 639, 819, 730)"
)
MONTHLY_WINDOWS = (
    "(6, 91, 273, 183), (12, 274, 457, 365), (18, 458, 638, 548), (24, 639, 819, 730)"
)
WIDE_WINDOWS = (
    "(6, 60, 330, 183), (12, 210, 510, 365), (18, 390, 690, 548), (24, 570, 880, 730)"
)

_BASELINE = (
    "id",
    "visitdate",
    "init_date",
    "base_visit",
    "indexn",
    "index_total",
    "druggrp",
)
_PRIOR = ("base_prev_generic", *(f"base_prev_{reason}" for reason in REASONS))
_STOP = (
    "has_stop",
    "cumstop",
    "first_stop_date",
    *(f"stop_{reason}" for reason in REASONS),
)
_SWITCH = ("first_switch", "switchname", "switch_start_date", "cumswitch")
TABLE_COLUMNS = (*_BASELINE, *_PRIOR, *_STOP, *_SWITCH, "fu_days", "fu_grp")


def expand_template(template: str, names: Sequence[str]) -> str:
    """Substitute each name for ``#`` in the template and join the results with commas."""
    return ", ".join(template.replace("#", name) for name in names)


def clean_name_sql(column: str) -> str:
    """Return a SQL expression that trims Unicode whitespace from a drug name and lowercases it."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"lower(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g'))"


def windows_table_sql(windows: str = MONTHLY_WINDOWS) -> str:
    """Return the follow-up windows as an inline ``VALUES`` table aliased ``w``."""
    return f"(VALUES {windows}) w (fu_grp, first_day, last_day, target_day)"


IN_MONTH = "date_trunc('month', v.visitdate) = date_trunc('month', i.init_date)"
_WITHIN_CUTOFF = f"({IN_MONTH} OR i.init_date - v.visitdate BETWEEN 1 AND {{}})"
CAN_BE_BASELINE = _WITHIN_CUTOFF.format(183)
BEST_BASELINE = f"first(v.visitdate ORDER BY {IN_MONTH} DESC, abs(v.visitdate - i.init_date), v.visitdate DESC)"
_LAST_REASONS = expand_template(
    "last(# ORDER BY row_no) FILTER (# IS NOT NULL) AS #", REASONS
)


def baseline_ctes(
    visits_sql: str = "FROM visits_a",
    drugs_sql: str = "FROM exposures_a",
    drug_filter: str = "true",
    cutoff: int = 183,
) -> str:
    """Return CTEs for deduplicated ``visits``, ``drugs``, first ``initiations`` and ``initiators`` with a baseline."""
    return f"""
visits AS (
    SELECT id, visitdate, indexn, index_total, min(row_no) AS row_no
    FROM ({visits_sql}) WHERE id IS NOT NULL AND visitdate IS NOT NULL GROUP BY ALL
),
drugs AS (FROM ({drugs_sql}) WHERE id IS NOT NULL),
initiations AS (
    SELECT id, generic_key AS druggrp, min(generic_start_date) AS init_date FROM drugs
    WHERE init_generic = 1 AND generic_key IS NOT NULL AND generic_start_date IS NOT NULL AND {drug_filter} GROUP BY ALL
),
initiators AS (
    SELECT id, druggrp, init_date, {BEST_BASELINE} AS base_visit
    FROM initiations i JOIN visits v USING (id) WHERE {_WITHIN_CUTOFF.format(cutoff)} GROUP BY id, druggrp, init_date
)"""


def initiator_table(
    visits_sql: str,
    drugs_sql: str,
    drug_filter: str,
    categories: str,
    windows: str,
    cutoff: int = 183,
) -> str:
    """Return SQL for all five cohort steps. ``drugs_sql`` must select registry A's columns plus ``switch_date``."""
    return f"""
WITH {baseline_ctes(visits_sql, drugs_sql, drug_filter, cutoff)},
cohort AS (
    SELECT *, (visitdate - init_date)::INT AS fu_days FROM initiators JOIN visits USING (id)
    WHERE visitdate >= base_visit
),
courses AS (
    SELECT id, generic_key, generic_start_date, {_LAST_REASONS}
    FROM drugs WHERE drug_category IN ({categories}) GROUP BY id, generic_key, generic_start_date
),
priors AS (
    SELECT id, druggrp, generic_key AS base_prev_generic, {expand_template("# AS base_prev_#", REASONS)}
    FROM initiators JOIN courses USING (id) WHERE generic_start_date < init_date
    QUALIFY row_number() OVER (PARTITION BY id, druggrp ORDER BY generic_start_date DESC, generic_key NULLS LAST) = 1
),
first_stops AS (
    SELECT id, generic_key AS druggrp, generic_stop_date AS stop_date, {expand_template("#", REASONS)}
    FROM drugs WHERE generic_stop_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, generic_key ORDER BY generic_stop_date, row_no) = 1
),
stops AS (
    SELECT s.*, min(visitdate) AS stop_visit
    FROM first_stops s JOIN cohort USING (id, druggrp) WHERE visitdate >= stop_date GROUP BY ALL
),
first_switches AS (
    SELECT id, druggrp, generic_key AS new_drug, switch_date FROM stops JOIN drugs USING (id)
    WHERE drug_category IN ({categories}) AND switch_date >= stop_date
        AND {clean_name_sql("generic_key")} <> {clean_name_sql("druggrp")}
    QUALIFY row_number() OVER (PARTITION BY id, druggrp ORDER BY switch_date, {clean_name_sql("generic_key")}, row_no) = 1
),
switches AS (
    SELECT s.*, min(visitdate) AS switch_visit
    FROM first_switches s JOIN cohort USING (id, druggrp) WHERE visitdate >= switch_date GROUP BY ALL
),
candidates AS (
    SELECT id, druggrp, fu_grp, row_no, fu_days, first_day, last_day, target_day, stop_date - init_date AS stop_day
    FROM cohort JOIN {windows_table_sql(windows)} ON fu_days BETWEEN first_day AND last_day
    LEFT JOIN stops USING (id, druggrp)
),
chosen AS (
    SELECT id, druggrp, fu_grp, CASE
        WHEN stop_day BETWEEN first_day AND last_day THEN coalesce(
            first(row_no ORDER BY fu_days, row_no) FILTER (fu_days >= stop_day), last(row_no ORDER BY fu_days, row_no))
        WHEN stop_day < first_day THEN first(row_no ORDER BY fu_days, row_no)
        ELSE first(row_no ORDER BY abs(fu_days - target_day), fu_days DESC, row_no DESC) END AS row_no
    FROM candidates GROUP BY id, druggrp, fu_grp, first_day, last_day, stop_day
)
SELECT {expand_template("#", _BASELINE + _PRIOR)},
    if(visitdate = stop_visit, 1, 0) AS has_stop,
    if(visitdate >= stop_visit, 1, 0) AS cumstop,
    if(cumstop = 1, stop_date, NULL) AS first_stop_date,
    {expand_template("if(cumstop = 1, #, NULL) AS stop_#", REASONS)},
    if(visitdate = switch_visit, 1, 0) AS first_switch,
    if(visitdate >= switch_visit, new_drug, NULL) AS switchname,
    if(visitdate >= switch_visit, switch_date, NULL) AS switch_start_date,
    if(visitdate >= switch_visit, 1, 0) AS cumswitch,
    fu_days, fu_grp
FROM cohort LEFT JOIN priors USING (id, druggrp) LEFT JOIN stops USING (id, druggrp)
LEFT JOIN switches USING (id, druggrp) LEFT JOIN chosen USING (id, druggrp, row_no)
"""


def table_a(
    drug: str | None = None, windows: str = MONTHLY_WINDOWS, before: str | None = None
) -> str:
    """Return SQL for registry A's initiator table, optionally limited to one drug or to rows entered before a date."""
    where_clause = f"WHERE entered_at < TIMESTAMP '{before}'" if before else ""
    drugs_sql = (
        f"SELECT *, generic_start_date AS switch_date FROM exposures_a {where_clause}"
    )
    return initiator_table(
        f"FROM visits_a {where_clause}",
        drugs_sql,
        f"generic_key = '{drug}'" if drug else "true",
        "250, 390",
        windows,
    )


def reason_category_sql(code: str) -> str:
    """Return a SQL expression that maps a reason code to its category."""
    return (
        f"CASE WHEN {code} IS NULL THEN NULL WHEN {code} IN (10, 13, 14, 15, 16) THEN 1 "
        f"WHEN {code} IN (1, 2, 3, 7, 18, 19, 20) THEN 2 ELSE 9 END"
    )


def with_measures(table_sql: str) -> str:
    """An initiator table with the measures of each visit and of the baseline."""
    return f"""
SELECT t.*, {expand_template("v.#", MEASURES)}, {expand_template("b.# AS base_#", MEASURES)} FROM ({table_sql}) t
JOIN (FROM visits_a QUALIFY row_no = max(row_no) OVER (PARTITION BY id, visitdate, indexn, index_total)) v
    ON v.id = t.id AND v.visitdate = t.visitdate
    AND v.indexn IS NOT DISTINCT FROM t.indexn AND v.index_total IS NOT DISTINCT FROM t.index_total
JOIN (FROM visits_a QUALIFY row_no = max(row_no) OVER (PARTITION BY id, visitdate)) b
    ON b.id = t.id AND b.visitdate = t.base_visit
"""


_FIELDS_B = ("reason1", "reason2", "reason3")
_REASON_CATEGORY_LABEL = "CASE #_3cat WHEN 1 THEN 'effectiveness' WHEN 2 THEN 'safety' WHEN 9 THEN 'other' END AS #_3cat_f"

EXPOSURES_B = f"""
SELECT row_no, id, drugkey, init, drugdate, reason1, reason2, reason3, coalesce(drug_category, 999) AS drug_category,
    {expand_template(reason_category_sql("#") + " AS #_3cat", _FIELDS_B)},
    {expand_template(_REASON_CATEGORY_LABEL, _FIELDS_B)},
    if(st IS NULL, NULL, drugdate) AS drug_start_date, if(stp IS NULL, NULL, drugdate) AS drug_stop_date
FROM drug_events_b LEFT JOIN drug_classes ON drug_name = {clean_name_sql("drugkey")}
"""

DATED_VISITS_B = r"""
SELECT row_no, id, visitdate AS typed, indexn, index_total,
    CASE WHEN p.a = p.b AND p.y NOT IN ('', '0000')
        THEN try_cast(concat_ws('-', p.y, p.m, p.d) AS DATE) END AS visitdate
FROM (
    SELECT *, regexp_extract(visitdate, '^ *(\d{4})([-/])(\d\d?)([-/])(\d\d?)(?:\D|$)', ['y', 'a', 'm', 'b', 'd']) AS p
    FROM visits_b
)
"""


def _table_b(drug_filter: str) -> str:
    drugs_sql = f"""
    SELECT row_no, id, drugkey AS generic_key, init AS init_generic, drugdate AS generic_start_date, drug_category,
        drug_stop_date AS generic_stop_date, drug_start_date AS switch_date,
        {expand_template("reason# AS reason_#, reason#_3cat AS reason_#_category", "123")}
    FROM ({EXPOSURES_B})"""
    return initiator_table(
        DATED_VISITS_B, drugs_sql, drug_filter, "250, 380, 390, 395", MONTHLY_WINDOWS
    )


ALL_DRUGS_TABLE_A = table_a()
STUDY_DRUG_TABLE = table_a("zelvoratinib")
ALL_DRUGS_TABLE_B = _table_b(
    "generic_key IN (SELECT drug_name FROM drug_classes WHERE drug_category IN (250, 380, 390, 395))"
)
STUDY_DRUG_TABLE_B = _table_b("generic_key = 'ondrevel'")

CLASS_TABLE = initiator_table(
    "FROM visits_a",
    "SELECT * REPLACE (drug_category::VARCHAR AS generic_key), generic_start_date AS switch_date FROM exposures_a",
    "generic_key IN ('250', '390')",
    "250, 390",
    MONTHLY_WINDOWS,
)

BASELINE_COHORT = f"SELECT {expand_template('#', _BASELINE)} FROM ({STUDY_DRUG_TABLE})"
PRIOR_THERAPY = (
    f"SELECT {expand_template('#', _BASELINE + _PRIOR)} FROM ({STUDY_DRUG_TABLE})"
)
FIRST_STOP = (
    f"SELECT {expand_template('#', _BASELINE + _STOP)} FROM ({STUDY_DRUG_TABLE})"
)
FIRST_SWITCH = f"SELECT {expand_template('#', _BASELINE)}, first_stop_date, {expand_template('#', _SWITCH)} FROM ({STUDY_DRUG_TABLE})"

_FOLLOWUP = (
    f"SELECT {expand_template('#', _BASELINE)}, first_stop_date, fu_days, fu_grp"
)
FOLLOWUP_WINDOWS = f"{_FOLLOWUP} FROM ({table_a('zelvoratinib', DEFAULT_WINDOWS)})"
FOLLOWUP_OVERLAPPING_WINDOWS = (
    f"{_FOLLOWUP} FROM ({table_a('zelvoratinib', WIDE_WINDOWS)})"
)

_DECODE_LABEL = """coalesce(
    (SELECT label FROM value_labels WHERE column_name = '#' AND edition = 'current' AND code = {0}#), {0}#::VARCHAR
) AS {0}#"""

DECODED_TABLE = f"""
SELECT * REPLACE ({expand_template(_DECODE_LABEL.format("base_prev_"), REASONS)}, {expand_template(_DECODE_LABEL.format("stop_"), REASONS)})
FROM ({STUDY_DRUG_TABLE})
"""

INITIATION_EVENTS = f"""
WITH {baseline_ctes()},
stopped AS (
    SELECT i.*, generic_stop_date AS first_stop_date, reason_1 AS stop_reason_1
    FROM initiations i LEFT JOIN drugs d ON d.id = i.id AND generic_key = druggrp AND generic_stop_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY i.id, druggrp ORDER BY generic_stop_date, row_no) = 1
)
SELECT s.*, generic_key AS switchname, generic_start_date AS switch_start_date
FROM stopped s LEFT JOIN drugs d ON d.id = s.id AND drug_category IN (250, 390)
    AND generic_start_date >= first_stop_date AND {clean_name_sql("generic_key")} <> {clean_name_sql("druggrp")}
QUALIFY row_number() OVER (PARTITION BY s.id, druggrp ORDER BY generic_start_date, {clean_name_sql("generic_key")}, row_no) = 1
"""


def _with_patients_first_stop(visits_sql: str, drug_filter: str) -> str:
    return f"""
WITH visit_rows AS ({visits_sql}),
first_stops AS (
    FROM exposures_a WHERE generic_stop_date IS NOT NULL AND {drug_filter}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY generic_stop_date, row_no) = 1
),
revealed AS (
    SELECT s.*, min(visitdate) AS stop_visit
    FROM first_stops s JOIN visit_rows USING (id) WHERE visitdate >= generic_stop_date GROUP BY ALL
)
SELECT v.*, if(visitdate = stop_visit, 1, 0) AS has_stop,
    if(coalesce(visitdate, DATE 'infinity') >= stop_visit, 1, 0) AS cumstop,
    if(cumstop = 1, generic_stop_date, NULL) AS first_stop_date, {expand_template("if(cumstop = 1, #, NULL) AS stop_#", REASONS)}
FROM visit_rows v LEFT JOIN revealed USING (id)
"""


FIRST_STOP_ANY_DRUG = _with_patients_first_stop(
    "SELECT row_no, id, visitdate FROM visits_a", "true"
)
FIRST_STOP_DRUG_FAMILY = _with_patients_first_stop(
    f"SELECT {expand_template('#', _BASELINE)} FROM ({table_a('altrevomab')})",
    "generic_key IN ('altrevomab', 'altrevomab-qxzt', 'altrevomab-wvkp')",
)

COLLAPSED_EXPOSURES = f"""
SELECT id, generic_key, generic_start_date, count(*) AS n_records, last(drug_category ORDER BY row_no) AS drug_category,
    {_LAST_REASONS}
FROM exposures_a WHERE id IS NOT NULL AND generic_start_date IS NOT NULL AND drug_category IN (250, 390)
GROUP BY id, generic_key, generic_start_date
"""

PRIOR_THERAPY_AT_VISIT = f"""
SELECT row_no, v.id, visitdate, generic_key AS base_prev_generic, {expand_template("# AS base_prev_#", REASONS)}
FROM visits_a v LEFT JOIN ({COLLAPSED_EXPOSURES}) c ON c.id = v.id AND generic_start_date < visitdate
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY generic_start_date DESC, generic_key NULLS LAST) = 1
"""

BASELINE_MEASURES = with_measures(
    f"SELECT id, visitdate, indexn, index_total, base_visit, fu_grp FROM ({STUDY_DRUG_TABLE})"
)

BASELINE_COVARIATES = f"""
WITH {baseline_ctes()}
SELECT i.*, site_id, age, sex, {expand_template("#", MEASURES)}, (
    SELECT count(DISTINCT nullif({clean_name_sql("generic_key")}, ''))::INT FROM drugs d
    WHERE d.id = i.id AND drug_category IN (250, 390) AND generic_start_date < i.init_date
) AS n_prior_drugs
FROM initiators i JOIN (FROM visits_a QUALIFY row_no = max(row_no) OVER (PARTITION BY id, visitdate)) v
    ON v.id = i.id AND v.visitdate = i.base_visit
"""

_STATE = """CASE WHEN switched <= #_date THEN 'switched' WHEN stopped <= #_date THEN 'stopped' ELSE 'on_drug' END
    AS #_state"""

TREATMENT_INTERVALS = f"""
WITH initiators AS (
    SELECT id, druggrp, init_date, max(visitdate) AS last_visit, max(first_stop_date) AS stopped,
        max(switch_start_date) AS switched
    FROM ({ALL_DRUGS_TABLE_A}) GROUP BY ALL
),
cuts AS (
    SELECT DISTINCT i.*, unnest([init_date, stopped, switched, visitdate]) AS from_date
    FROM initiators i JOIN visits_a USING (id)
),
intervals AS (
    SELECT *, lead(from_date) OVER (PARTITION BY id, druggrp ORDER BY from_date) AS to_date
    FROM cuts WHERE from_date BETWEEN init_date AND last_visit QUALIFY to_date IS NOT NULL
)
SELECT i.id, druggrp, {expand_template("(#_date - init_date)::INT AS #_day", ("from", "to"))}, {expand_template(_STATE, ("from", "to"))},
    {expand_template("last(# ORDER BY visitdate, row_no) FILTER (# IS NOT NULL) AS #", MEASURES)}
FROM intervals i LEFT JOIN visits_a v ON v.id = i.id AND visitdate <= from_date GROUP BY ALL
"""
