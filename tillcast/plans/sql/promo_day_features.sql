-- The campaigns that apply to each category on each day.
WITH campaigns AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(start_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS start_date,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(end_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS end_date
    )
    FROM (SELECT DISTINCT * FROM promotions)
),
grid AS (
    SELECT category, day::DATE AS feature_date
    FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL),
        generate_series(DATE '2012-07-01', DATE '2024-07-01', INTERVAL 1 DAY) AS days(day)
)
SELECT category, feature_date,
    count(start_date) > 0 AS has_promo,
    count(start_date)::INT AS active_count,
    coalesce(max(discount_value) FILTER (promo_type = 'percentage'), 0) AS max_percent_discount,
    coalesce(max(discount_value) FILTER (promo_type = 'fixed'), 0) AS max_fixed_discount
FROM grid
LEFT JOIN campaigns ON feature_date BETWEEN start_date AND end_date
    AND coalesce(applicable_category, 'ALL') IN ('ALL', category)
GROUP BY category, feature_date
