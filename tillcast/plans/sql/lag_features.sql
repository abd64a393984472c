-- Revenue and cost exactly 7 and 14 days earlier.
WITH ledger AS (
    SELECT DISTINCT * FROM daily_ledger
)
SELECT today.*, week_ago.revenue AS revenue_lag_7, fortnight_ago.revenue AS revenue_lag_14,
    week_ago.cogs AS cogs_lag_7, fortnight_ago.cogs AS cogs_lag_14
FROM ledger AS today
LEFT JOIN ledger AS week_ago
    ON week_ago.store_id = today.store_id AND week_ago.sale_date = today.sale_date - 7
LEFT JOIN ledger AS fortnight_ago
    ON fortnight_ago.store_id = today.store_id AND fortnight_ago.sale_date = today.sale_date - 14
