"""DuckDB reference queries that provide expected test results for the corpus queries expressible in SQL."""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
vocabulary AS (SELECT lang, term, count(*)::HUGEINT AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
),
shares AS (SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM counts),
lang_shares AS (SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q FROM vocabulary),
pairs AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs ON (pairs.lang, pairs.source, pairs.item) = (a.lang, a.source, b.source)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN lang_shares USING (lang, term) WHERE shares.n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 10
"""
