-- The divergence between the sources of each language, and the terms that set each source apart.
WITH texts AS (
    SELECT row_number() OVER () AS document,
        coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
occurrences AS (
    SELECT document, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
kept AS (
    SELECT lang, term FROM occurrences GROUP BY ALL HAVING count(DISTINCT document) >= 10
),
sources AS (
    SELECT DISTINCT lang, source FROM texts
),
counts AS (
    SELECT lang, source, term, count(document)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
),
shares AS (
    SELECT *,
        count(*) OVER (PARTITION BY lang, source) AS vocabulary,
        1 + 1000000000 * (n + 2) // (sum(n) OVER (PARTITION BY lang, source) + 2 * vocabulary) AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2)
            // (sum(n) OVER (PARTITION BY lang) + 2 * vocabulary) AS q
    FROM counts
),
items AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
        coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM sources AS one
    JOIN sources AS other ON other.lang = one.lang AND other.source <> one.source
    LEFT JOIN shares AS a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares AS b ON b.lang = one.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
