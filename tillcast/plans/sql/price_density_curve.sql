-- Gaussian kernel densities of price and of log price at 200 points.
WITH measures AS (
    SELECT 'price' AS measure, price::DOUBLE AS x FROM products WHERE price IS NOT NULL
    UNION ALL
    SELECT 'price_log', ln(1 + price) FROM products WHERE price > -1
),
shapes AS (
    SELECT measure, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth
    FROM measures
    GROUP BY measure
    HAVING count(DISTINCT x) > 1
),
grid AS (
    SELECT *, low + (high - low) * (point_no - 1) / 199 AS grid_value
    FROM shapes, generate_series(1, 200) AS points(point_no)
)
SELECT measure, point_no::INT AS point_no, grid_value, bandwidth,
    avg(exp(-0.5 * pow((grid_value - x) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density,
    density * count(*) * (high - low) / 30 AS scaled_count
FROM grid
JOIN measures USING (measure)
GROUP BY measure, point_no, grid_value, bandwidth, low, high
