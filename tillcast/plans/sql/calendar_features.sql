-- The calendar fields of each ledger day.
SELECT store_id, sale_date, revenue,
    year(sale_date)::INT AS sale_year,
    quarter(sale_date)::INT AS quarter_no,
    month(sale_date)::INT AS month_no,
    day(sale_date)::INT AS day_no,
    dayofyear(sale_date)::INT AS day_of_year,
    (isodow(sale_date) - 1)::INT AS weekday_no,
    sale_year - 2022 AS years_ahead,
    weekday_no >= 5 AS is_weekend,
    strftime(sale_date, '%m-%d') IN ('01-01', '05-01', '11-11', '12-25') AS is_holiday
FROM (SELECT DISTINCT * FROM daily_ledger)
