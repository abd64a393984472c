-- Span, present days and gaps of each store's series.
WITH steps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) AS step
    FROM daily_ledger
)
SELECT store_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
    last_date - first_date + 1 AS span_days,
    count(*) AS row_count,
    count(DISTINCT sale_date) AS distinct_days,
    span_days - distinct_days AS missing_days,
    greatest(max(step) - 1, 0) AS longest_gap,
    row_count = span_days AS rows_match_span,
    missing_days = 0 AS is_complete
FROM steps
GROUP BY store_id
