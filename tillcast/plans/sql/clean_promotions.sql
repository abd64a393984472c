-- The distinct, non-empty campaigns with parsed dates.
WITH campaigns AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(start_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS start_date,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(end_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS end_date
    )
    FROM (FROM promotions EXCEPT FROM promotions WHERE COLUMNS(*) IS NULL)
)
SELECT * REPLACE (coalesce(applicable_category, 'ALL') AS applicable_category),
    CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'undated'
        WHEN end_date < start_date THEN 'reversed' ELSE 'ok' END AS period_status
FROM campaigns
