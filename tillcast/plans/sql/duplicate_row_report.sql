-- Surplus copies per table.
WITH declared AS (
    SELECT table_name, column_name, data_type, ordinal_position
    FROM information_schema.columns
    WHERE table_name IN (
        'order_items', 'shop_orders', 'products', 'zip_areas', 'shop_customers',
        'shipments', 'order_returns', 'product_reviews', 'inventory', 'daily_ledger',
        'promotions'
    )
),
piles AS (
    SELECT 'order_items' AS table_name, copies
    FROM (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL)
    UNION ALL
    SELECT 'shop_orders' AS table_name, copies
    FROM (SELECT *, count(*) AS copies FROM shop_orders GROUP BY ALL)
    UNION ALL
    SELECT 'products' AS table_name, copies
    FROM (SELECT *, count(*) AS copies FROM products GROUP BY ALL)
    UNION ALL
    SELECT 'zip_areas' AS table_name, copies
    FROM (SELECT *, count(*) AS copies FROM zip_areas GROUP BY ALL)
    UNION ALL
    SELECT 'shop_customers' AS table_name, copies
    FROM (SELECT *, count(*) AS copies FROM shop_customers GROUP BY ALL)
    UNION ALL
    SELECT 'shipments' AS table_name, copies
    FROM (SELECT *, count(*) AS copies FROM shipments GROUP BY ALL)
    UNION ALL
    SELECT 'order_returns' AS table_name, copies
    FROM (SELECT *, count(*) AS copies FROM order_returns GROUP BY ALL)
    UNION ALL
    SELECT 'product_reviews' AS table_name, copies
    FROM (SELECT *, count(*) AS copies FROM product_reviews GROUP BY ALL)
    UNION ALL
    SELECT 'inventory' AS table_name, copies
    FROM (SELECT *, count(*) AS copies FROM inventory GROUP BY ALL)
    UNION ALL
    SELECT 'daily_ledger' AS table_name, copies
    FROM (SELECT *, count(*) AS copies FROM daily_ledger GROUP BY ALL)
    UNION ALL
    SELECT 'promotions' AS table_name, copies
    FROM (SELECT *, count(*) AS copies FROM promotions GROUP BY ALL)
)
SELECT table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
    count(*) FILTER (copies > 1) AS repeated_rows,
    coalesce(max(copies), 0) AS most_copies
FROM (SELECT DISTINCT table_name FROM declared)
LEFT JOIN piles USING (table_name)
GROUP BY table_name
