-- Thirty equal bins of price and of log price.
WITH measures AS (
    -- Prices are in cents, so that one on an edge compares exactly.
    SELECT 'price' AS measure, (price * 100)::DOUBLE AS x, 100 AS unit
    FROM products WHERE price IS NOT NULL
    UNION ALL
    SELECT 'price_log', ln(1 + price), 1 FROM products WHERE price > -1
),
bins AS (
    SELECT measure, min(x) AS low, max(x) AS high,
        unnest(generate_series(1, CASE WHEN min(x) = max(x) THEN 1 ELSE 30 END)) AS bin_no
    FROM measures
    GROUP BY measure
)
SELECT measure, bin_no::INT AS bin_no,
    (low + (high - low) * (bin_no - 1) / 30) / unit AS lower_edge,
    (low + (high - low) * bin_no / 30) / unit AS upper_edge,
    count(*) FILTER (
        30 * (x - low) >= (high - low) * (bin_no - 1)
        AND (30 * (x - low) < (high - low) * bin_no OR bin_no = 30 OR low = high)
    ) AS product_count
FROM bins
JOIN measures USING (measure)
GROUP BY measure, bin_no, low, high, unit
