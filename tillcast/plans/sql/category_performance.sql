-- Revenue, profit and margin per category, with ranks.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
),
totals AS (
    SELECT category, sum(quantity)::BIGINT AS units, sum(net)::DECIMAL(38, 2) AS revenue,
        (revenue - sum(quantity::DECIMAL(19, 0) * cogs))::DECIMAL(38, 2) AS gross_profit,
        (100 * gross_profit) / nullif(100 * revenue, 0) AS gross_margin
    FROM lines
    JOIN products USING (product_id)
    WHERE net IS NOT NULL AND category IS NOT NULL AND cogs IS NOT NULL
    GROUP BY category
)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
    rank() OVER (ORDER BY gross_profit DESC) AS profit_rank,
    CASE WHEN gross_margin IS NOT NULL
        THEN rank() OVER (ORDER BY gross_margin DESC) END AS margin_rank
FROM totals
