-- Monthly demand and lost revenue, scaled up from the days in stock.
WITH stock AS (
    SELECT *, day(last_day(month_end)) AS days FROM (SELECT DISTINCT * FROM inventory)
)
SELECT product_id, month_end, units_sold, stockout_days,
    units_sold * days / nullif(days - stockout_days, 0) AS estimated_demand,
    estimated_demand - units_sold AS lost_units,
    lost_units * price AS lost_revenue
FROM stock
JOIN products USING (product_id)
WHERE units_sold >= 0 AND stockout_days BETWEEN 0 AND days
