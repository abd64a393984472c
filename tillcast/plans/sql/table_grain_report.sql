-- Rows, copies and keys per table, and the columns that mostly hold dates.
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
dated AS (
    SELECT table_name, column_name, 2 * count(
        CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(cell, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END
    ) > count(cell) AS mostly_dates
    FROM cells
    GROUP BY ALL
),
times AS (
    SELECT table_name, coalesce(string_agg(column_name, ',' ORDER BY ordinal_position)
        FILTER (data_type IN ('DATE', 'TIMESTAMP') OR mostly_dates), '') AS time_columns
    FROM declared
    LEFT JOIN dated USING (table_name, column_name)
    GROUP BY table_name
),
per_key AS (
    SELECT 'order_items' AS table_name, order_id IS NULL OR product_id IS NULL AS has_null,
        count(*) AS delivered, count(DISTINCT whole_row) AS versions
    FROM order_items AS whole_row GROUP BY order_id, product_id
    UNION ALL
    SELECT 'shop_orders' AS table_name, order_id IS NULL AS has_null,
        count(*) AS delivered, count(DISTINCT whole_row) AS versions
    FROM shop_orders AS whole_row GROUP BY order_id
    UNION ALL
    SELECT 'products' AS table_name, product_id IS NULL AS has_null,
        count(*) AS delivered, count(DISTINCT whole_row) AS versions
    FROM products AS whole_row GROUP BY product_id
    UNION ALL
    SELECT 'zip_areas' AS table_name, zip IS NULL AS has_null,
        count(*) AS delivered, count(DISTINCT whole_row) AS versions
    FROM zip_areas AS whole_row GROUP BY zip
    UNION ALL
    SELECT 'shop_customers' AS table_name, customer_id IS NULL AS has_null,
        count(*) AS delivered, count(DISTINCT whole_row) AS versions
    FROM shop_customers AS whole_row GROUP BY customer_id
    UNION ALL
    SELECT 'shipments' AS table_name, order_id IS NULL AS has_null,
        count(*) AS delivered, count(DISTINCT whole_row) AS versions
    FROM shipments AS whole_row GROUP BY order_id
    UNION ALL
    SELECT 'order_returns' AS table_name, return_id IS NULL AS has_null,
        count(*) AS delivered, count(DISTINCT whole_row) AS versions
    FROM order_returns AS whole_row GROUP BY return_id
    UNION ALL
    SELECT 'product_reviews' AS table_name, review_id IS NULL AS has_null,
        count(*) AS delivered, count(DISTINCT whole_row) AS versions
    FROM product_reviews AS whole_row GROUP BY review_id
    UNION ALL
    SELECT 'inventory' AS table_name, product_id IS NULL OR month_end IS NULL AS has_null,
        count(*) AS delivered, count(DISTINCT whole_row) AS versions
    FROM inventory AS whole_row GROUP BY product_id, month_end
    UNION ALL
    SELECT 'daily_ledger' AS table_name, store_id IS NULL OR sale_date IS NULL AS has_null,
        count(*) AS delivered, count(DISTINCT whole_row) AS versions
    FROM daily_ledger AS whole_row GROUP BY store_id, sale_date
    UNION ALL
    SELECT 'promotions' AS table_name, promo_id IS NULL AS has_null,
        count(*) AS delivered, count(DISTINCT whole_row) AS versions
    FROM promotions AS whole_row GROUP BY promo_id
)
SELECT table_name,
    coalesce(sum(delivered), 0)::BIGINT AS row_count,
    coalesce(sum(delivered - versions), 0)::BIGINT AS duplicate_rows,
    count(delivered) AS distinct_keys,
    coalesce(sum(delivered) FILTER (has_null), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (versions > 1) AS conflicting_keys,
    distinct_keys = row_count AS key_is_unique,
    time_columns
FROM times
LEFT JOIN per_key USING (table_name)
GROUP BY table_name, time_columns
