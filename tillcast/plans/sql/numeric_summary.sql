-- Exact summary statistics of five columns, copies included.
SELECT 'products' AS table_name, 'price' AS column_name, count(x) AS value_count,
    avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM (SELECT price::DOUBLE AS x FROM products)
UNION ALL
SELECT 'products' AS table_name, 'cogs' AS column_name, count(x) AS value_count,
    avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM (SELECT cogs::DOUBLE AS x FROM products)
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, count(x) AS value_count,
    avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM (SELECT quantity::DOUBLE AS x FROM order_items)
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, count(x) AS value_count,
    avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM (SELECT unit_price::DOUBLE AS x FROM order_items)
UNION ALL
SELECT 'order_items' AS table_name, 'discount_amount' AS column_name, count(x) AS value_count,
    avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM (SELECT discount_amount::DOUBLE AS x FROM order_items)
