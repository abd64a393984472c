-- The first three and the last five days of each store.
WITH ledger AS (
    SELECT DISTINCT * FROM daily_ledger
)
SELECT store_id, 'head' AS side,
    (row_number() OVER (PARTITION BY store_id ORDER BY sale_date))::INT AS place,
    sale_date, revenue, cogs
FROM ledger
QUALIFY place <= 3
UNION ALL
SELECT store_id, 'tail' AS side,
    (row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC))::INT AS place,
    sale_date, revenue, cogs
FROM ledger
QUALIFY place <= 5
