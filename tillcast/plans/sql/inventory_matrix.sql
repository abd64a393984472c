-- Each product's class against the median speed and depth of stock.
WITH stock AS (
    SELECT *, day(last_day(month_end)) AS days FROM (SELECT DISTINCT * FROM inventory)
),
turnover AS (
    SELECT product_id, count(*) AS month_count, sum(units_sold) / sum(days) AS daily_units,
        sum(stock_on_hand) * sum(days) / nullif(count(*) * sum(units_sold), 0) AS days_of_supply
    FROM stock
    WHERE units_sold >= 0 AND stock_on_hand >= 0
    GROUP BY product_id
)
SELECT *, CASE WHEN days_of_supply IS NULL THEN 'no_sales' ELSE
    CASE WHEN daily_units > (SELECT median(daily_units) FROM turnover WHERE daily_units > 0)
        THEN 'fast_' ELSE 'slow_' END
    || CASE WHEN days_of_supply > (SELECT median(days_of_supply) FROM turnover)
        THEN 'deep' ELSE 'lean' END
    END AS stock_class
FROM turnover
