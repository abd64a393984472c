-- Mean daily revenue before, during and after each campaign.
WITH days AS (
    SELECT DISTINCT * FROM daily_ledger WHERE revenue IS NOT NULL
),
campaigns AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(start_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS start_date,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(end_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS end_date
    )
    FROM (SELECT DISTINCT * FROM promotions)
)
SELECT store_id, promo_id,
    count(*) FILTER (sale_date BETWEEN start_date AND end_date) AS days_during,
    avg(revenue) FILTER (sale_date < start_date) AS mean_before,
    avg(revenue) FILTER (sale_date BETWEEN start_date AND end_date) AS mean_during,
    avg(revenue) FILTER (sale_date > end_date) AS mean_after,
    100 * (mean_during / nullif(mean_before, 0) - 1) AS uplift_pct
FROM days
JOIN campaigns ON sale_date BETWEEN start_date - 14 AND end_date + 14
WHERE promo_id IS NOT NULL AND start_date <= end_date
GROUP BY store_id, promo_id
HAVING days_during > 0
