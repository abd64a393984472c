-- Each product's stock at the end of 2022, shared among the regions by largest remainders.
WITH stocks AS (
    SELECT product_id, max(stock_on_hand) FILTER (month_end = DATE '2022-12-31')::HUGEINT AS stock,
        sum(units_sold) / nullif(sum(day(last_day(month_end)) - stockout_days), 0) AS rate
    FROM (SELECT DISTINCT * FROM inventory)
    WHERE year(month_end) = 2022 AND units_sold >= 0 AND stock_on_hand >= 0
        AND stockout_days BETWEEN 0 AND day(last_day(month_end))
    GROUP BY product_id
),
weights AS (
    SELECT category, region, sum(quantity) AS weight,
        sum(sum(quantity)) OVER (PARTITION BY category) AS category_weight
    FROM (SELECT DISTINCT * FROM order_items)
    JOIN products USING (product_id)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN zip_areas USING (zip)
    WHERE year(order_date) = 2022 AND quantity > 0 AND region IS NOT NULL
    GROUP BY category, region
),
claims AS (
    SELECT *, stock * weight // category_weight AS whole, row_number() OVER (
        PARTITION BY product_id ORDER BY stock * weight % category_weight DESC, region
    ) AS place
    FROM stocks JOIN products USING (product_id) JOIN weights USING (category)
    WHERE stock IS NOT NULL
)
SELECT product_id, region, weight / category_weight AS share,
    (whole + (place <= stock - sum(whole) OVER (PARTITION BY product_id))::INT)::BIGINT
        AS allocated_units,
    31 * rate * share AS expected_units,
    allocated_units / nullif(expected_units, 0) AS cover
FROM claims
