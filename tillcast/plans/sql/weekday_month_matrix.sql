-- Each store's mean revenue by weekday and month.
WITH days AS (
    SELECT DISTINCT * FROM daily_ledger WHERE revenue IS NOT NULL
)
SELECT store_id, (isodow(sale_date) - 1)::INT AS weekday_no,
    avg(revenue) FILTER (month(sale_date) = 1) AS m01,
    avg(revenue) FILTER (month(sale_date) = 2) AS m02,
    avg(revenue) FILTER (month(sale_date) = 3) AS m03,
    avg(revenue) FILTER (month(sale_date) = 4) AS m04,
    avg(revenue) FILTER (month(sale_date) = 5) AS m05,
    avg(revenue) FILTER (month(sale_date) = 6) AS m06,
    avg(revenue) FILTER (month(sale_date) = 7) AS m07,
    avg(revenue) FILTER (month(sale_date) = 8) AS m08,
    avg(revenue) FILTER (month(sale_date) = 9) AS m09,
    avg(revenue) FILTER (month(sale_date) = 10) AS m10,
    avg(revenue) FILTER (month(sale_date) = 11) AS m11,
    avg(revenue) FILTER (month(sale_date) = 12) AS m12
FROM days
GROUP BY store_id, weekday_no
