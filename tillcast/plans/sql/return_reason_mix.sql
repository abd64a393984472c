-- The share of each return reason by category and by size.
WITH reasons AS (
    SELECT return_reason, return_quantity, category, size
    FROM (SELECT DISTINCT * FROM order_returns)
    JOIN products USING (product_id)
    WHERE return_reason IS NOT NULL
)
SELECT dimension, segment, return_reason, count(*) AS return_count,
    coalesce(sum(return_quantity), 0)::BIGINT AS returned_units,
    count(*) / sum(count(*)) OVER (PARTITION BY dimension, segment) AS share
FROM reasons
UNPIVOT (segment FOR dimension IN (category, size))
GROUP BY dimension, segment, return_reason
