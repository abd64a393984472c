-- Fill rate, sell-through, days of supply and overstock per month and category.
WITH stock AS (
    SELECT *, day(last_day(month_end)) AS days FROM (SELECT DISTINCT * FROM inventory)
)
SELECT month_end, category, count(*) AS product_count,
    sum(units_sold)::BIGINT AS units_sold,
    sum(stock_on_hand)::BIGINT AS stock_on_hand,
    1 - sum(stockout_days) / (days * count(*)) AS fill_rate,
    sum(units_sold) / nullif(sum(units_sold + stock_on_hand), 0) AS sell_through,
    sum(stock_on_hand) * days / nullif(sum(units_sold), 0) AS days_of_supply,
    count(*) FILTER (stock_on_hand * days > 90 * units_sold) AS overstock_products
FROM stock
JOIN products USING (product_id)
WHERE units_sold >= 0 AND stock_on_hand >= 0 AND stockout_days BETWEEN 0 AND days
    AND category IS NOT NULL
GROUP BY month_end, category, days
