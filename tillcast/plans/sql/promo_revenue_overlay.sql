-- The ledger days of 2022 with the campaigns of that year that cover them.
WITH ledger AS (
    SELECT DISTINCT * FROM daily_ledger
),
campaigns AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(start_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS start_date,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(end_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS end_date
    )
    FROM (SELECT DISTINCT * FROM promotions)
),
of_the_year AS (
    FROM campaigns
    WHERE promo_id IS NOT NULL AND start_date >= DATE '2022-01-01' AND end_date <= DATE '2022-12-31'
)
SELECT store_id, sale_date, promo_id, promo_name, revenue
FROM ledger
LEFT JOIN of_the_year ON sale_date BETWEEN start_date AND end_date
WHERE year(sale_date) = 2022
