WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT item, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))])
            AS ngram
    FROM worded WHERE item IS NOT NULL AND len(words) > 0
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word
    FROM worded WHERE item IS NULL
), ahead AS (
    SELECT doc_id, start,
        list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
            AS words
    FROM placed
), sized AS (
    SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM ahead
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + sized.size)) AS place
    FROM sized JOIN item_windows
        ON item_windows.size = sized.size AND ngram = array_to_string(words[1:sized.size], ' ')
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE item IS NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
