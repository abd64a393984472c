-- Net sales = orders x basket x sum(share x price) x kept, replaced factor by factor.
WITH lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
    FROM (SELECT DISTINCT * FROM order_items)
),
sold AS (
    SELECT year(order_date)::INT AS sale_year, order_id, category, quantity, net,
        net + discount_amount AS gross
    FROM lines
    JOIN products USING (product_id)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE quantity > 0 AND unit_price > 0
        AND net IS NOT NULL AND order_date IS NOT NULL AND category IS NOT NULL
),
years AS (
    SELECT sale_year, sum(net) AS net, count(DISTINCT order_id) AS orders,
        sum(quantity) / count(DISTINCT order_id) AS basket, sum(net) / sum(gross) AS kept
    FROM sold
    GROUP BY sale_year
),
mix AS (
    SELECT sale_year, category, sum(gross) / sum(quantity) AS price,
        sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY sale_year) AS share
    FROM sold
    GROUP BY sale_year, category
),
blends AS (
    SELECT sale_year,
        sum(earlier.share * earlier.price) AS old_mix_old_price,
        sum(later.share * coalesce(earlier.price, later.price)) AS new_mix_old_price,
        sum(later.share * later.price) AS new_mix_new_price
    FROM mix AS later
    FULL JOIN (SELECT * REPLACE (sale_year + 1 AS sale_year) FROM mix) AS earlier
        USING (sale_year, category)
    GROUP BY sale_year
)
SELECT later.sale_year, later.net::DECIMAL(38, 2) AS net_sales,
    (later.net - earlier.net)::DECIMAL(38, 2) AS net_change,
    (later.orders - earlier.orders) * earlier.basket * old_mix_old_price * earlier.kept
        AS orders_effect,
    later.orders * (later.basket - earlier.basket) * old_mix_old_price * earlier.kept
        AS basket_effect,
    later.orders * later.basket * (new_mix_old_price - old_mix_old_price) * earlier.kept
        AS mix_effect,
    later.orders * later.basket * (new_mix_new_price - new_mix_old_price) * earlier.kept
        AS price_effect,
    later.orders * later.basket * new_mix_new_price * (later.kept - earlier.kept)
        AS discount_effect
FROM years AS later
JOIN years AS earlier ON earlier.sale_year = later.sale_year - 1
JOIN blends ON blends.sale_year = later.sale_year
