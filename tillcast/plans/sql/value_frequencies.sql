-- The frequency of each value of three columns, copies included.
WITH cells AS (
    SELECT 'quantity' AS column_name, quantity::VARCHAR AS value_text FROM order_items
    UNION ALL SELECT 'promo_id', promo_id FROM order_items
    UNION ALL SELECT 'promo_channel', promo_channel FROM promotions
)
SELECT column_name, value_text, count(*) AS frequency,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) AS place
FROM cells
WHERE value_text IS NOT NULL
GROUP BY column_name, value_text
