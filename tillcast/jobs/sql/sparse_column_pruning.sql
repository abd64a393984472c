-- The nulls of every column, and whether they are over 99% of its rows.
WITH declared AS (
    SELECT table_name, column_name, data_type, ordinal_position
    FROM information_schema.columns
    WHERE table_name IN (
        'order_items', 'shop_orders', 'products', 'zip_areas', 'shop_customers',
        'shipments', 'order_returns', 'product_reviews', 'inventory', 'daily_ledger',
        'promotions'
    )
),
cells AS (
    SELECT 'order_items' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'zip_areas' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM zip_areas)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shipments' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shipments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_returns' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_returns)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_reviews' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inventory' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'daily_ledger' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM daily_ledger)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'promotions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM promotions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name,
    coalesce(row_count, 0) AS row_count,
    coalesce(null_count, 0) AS null_count,
    coalesce(100 * null_count > 99 * row_count, false) AS dropped
FROM declared
LEFT JOIN counts USING (table_name, column_name)
