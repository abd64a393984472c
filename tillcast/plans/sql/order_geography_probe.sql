-- The shape of the inner join of orders and zip codes.
SELECT (SELECT count(*) FROM shop_orders) AS probed_rows,
    (SELECT count(*) FROM shop_orders JOIN zip_areas USING (zip)) AS joined_rows,
    (SELECT count(*)::INT FROM (DESCRIBE FROM shop_orders JOIN zip_areas USING (zip)))
        AS joined_columns,
    (SELECT count(*) FROM shop_orders ANTI JOIN zip_areas USING (zip)) AS lost_rows
