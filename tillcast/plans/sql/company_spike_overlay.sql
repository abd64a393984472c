-- The company's days of 2022 with their campaigns and whether revenue spikes.
WITH days AS (
    SELECT sale_date, sum(revenue) AS revenue
    FROM (SELECT DISTINCT * FROM daily_ledger)
    WHERE year(sale_date) = 2022
    GROUP BY sale_date
),
campaigns AS (
    SELECT promo_id,
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(start_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS start_date,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(end_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS end_date
    FROM (SELECT DISTINCT * FROM promotions)
),
quartiles AS (
    SELECT quantile_cont(100 * revenue, 0.25) AS q1, quantile_cont(100 * revenue, 0.75) AS q3 FROM days
)
SELECT sale_date, revenue,
    coalesce(
        list(promo_id ORDER BY promo_id) FILTER (year(start_date) = 2022 AND year(end_date) = 2022), []
    ) AS promo_ids,
    count(promo_id) > 0 AS has_promo,
    coalesce(200 * revenue > (SELECT 5 * q3 - 3 * q1 FROM quartiles), false) AS is_spike
FROM days
LEFT JOIN campaigns ON promo_id IS NOT NULL AND sale_date BETWEEN start_date AND end_date
GROUP BY sale_date, revenue
