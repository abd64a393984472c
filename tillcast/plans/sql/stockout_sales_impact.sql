-- Mean monthly order revenue with and without a stockout.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
),
sales AS (
    SELECT product_id, last_day(order_date) AS month, sum(net) AS net
    FROM lines
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    GROUP BY ALL
)
SELECT stock.product_id,
    count(*) FILTER (stockout_flag = 1) AS stockout_months,
    count(*) FILTER (stockout_flag = 0) AS stocked_months,
    avg(coalesce(net, 0)) FILTER (stockout_flag = 1) AS mean_sales_stockout,
    avg(coalesce(net, 0)) FILTER (stockout_flag = 0) AS mean_sales_stocked,
    mean_sales_stockout / nullif(mean_sales_stocked, 0) AS sales_ratio
FROM (SELECT DISTINCT * FROM inventory) AS stock
LEFT JOIN sales ON sales.product_id = stock.product_id AND sales.month = last_day(month_end)
GROUP BY stock.product_id
HAVING stockout_months > 0 AND stocked_months > 0
