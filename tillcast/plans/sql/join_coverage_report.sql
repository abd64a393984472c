-- What an inner join over each link loses and produces, copies included.
SELECT 'order_items' AS child_table, 'order_id' AS key_column, 'shop_orders' AS parent_table,
    count(*) AS child_rows,
    count(*) FILTER (order_id IS NULL) AS null_key_rows,
    count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) AS unmatched_rows,
    count(*) FILTER (order_id IN (SELECT order_id FROM shop_orders)) AS matched_rows,
    (SELECT count(*) FROM order_items JOIN shop_orders USING (order_id)) AS joined_rows
FROM order_items
UNION ALL
SELECT 'shipments' AS child_table, 'order_id' AS key_column, 'shop_orders' AS parent_table,
    count(*) AS child_rows,
    count(*) FILTER (order_id IS NULL) AS null_key_rows,
    count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) AS unmatched_rows,
    count(*) FILTER (order_id IN (SELECT order_id FROM shop_orders)) AS matched_rows,
    (SELECT count(*) FROM shipments JOIN shop_orders USING (order_id)) AS joined_rows
FROM shipments
UNION ALL
SELECT 'order_returns' AS child_table, 'order_id' AS key_column, 'shop_orders' AS parent_table,
    count(*) AS child_rows,
    count(*) FILTER (order_id IS NULL) AS null_key_rows,
    count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) AS unmatched_rows,
    count(*) FILTER (order_id IN (SELECT order_id FROM shop_orders)) AS matched_rows,
    (SELECT count(*) FROM order_returns JOIN shop_orders USING (order_id)) AS joined_rows
FROM order_returns
UNION ALL
SELECT 'order_items' AS child_table, 'product_id' AS key_column, 'products' AS parent_table,
    count(*) AS child_rows,
    count(*) FILTER (product_id IS NULL) AS null_key_rows,
    count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
        AS unmatched_rows,
    count(*) FILTER (product_id IN (SELECT product_id FROM products)) AS matched_rows,
    (SELECT count(*) FROM order_items JOIN products USING (product_id)) AS joined_rows
FROM order_items
UNION ALL
SELECT 'inventory' AS child_table, 'product_id' AS key_column, 'products' AS parent_table,
    count(*) AS child_rows,
    count(*) FILTER (product_id IS NULL) AS null_key_rows,
    count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
        AS unmatched_rows,
    count(*) FILTER (product_id IN (SELECT product_id FROM products)) AS matched_rows,
    (SELECT count(*) FROM inventory JOIN products USING (product_id)) AS joined_rows
FROM inventory
UNION ALL
SELECT 'shop_orders' AS child_table, 'zip' AS key_column, 'zip_areas' AS parent_table,
    count(*) AS child_rows,
    count(*) FILTER (zip IS NULL) AS null_key_rows,
    count(zip) FILTER (zip NOT IN (SELECT zip FROM zip_areas)) AS unmatched_rows,
    count(*) FILTER (zip IN (SELECT zip FROM zip_areas)) AS matched_rows,
    (SELECT count(*) FROM shop_orders JOIN zip_areas USING (zip)) AS joined_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS child_table, 'customer_id' AS key_column, 'shop_customers' AS parent_table,
    count(*) AS child_rows,
    count(*) FILTER (customer_id IS NULL) AS null_key_rows,
    count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM shop_customers))
        AS unmatched_rows,
    count(*) FILTER (customer_id IN (SELECT customer_id FROM shop_customers)) AS matched_rows,
    (SELECT count(*) FROM shop_orders JOIN shop_customers USING (customer_id)) AS joined_rows
FROM shop_orders
