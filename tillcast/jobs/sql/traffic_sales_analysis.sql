-- How net sales follow each source's sessions by 0 to 14 days; a null source stands for all.
WITH split AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM traffic_csv_lines
    WHERE line <> ''
),
data_lines AS (
    SELECT file_name, line_no,
        [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN field END
            FOR field IN fields] AS cells
    FROM split
    WHERE line_no <> 1
),
judged AS (
    SELECT *,
        CASE WHEN regexp_full_match(cells[1], '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(cells[1], ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS day,
        CASE WHEN cells IS NULL OR len(cells) <> 7 THEN 'bad_shape'
            WHEN (cells[1] IS NOT NULL AND day IS NULL)
                OR NOT regexp_full_match(cells[3], '-?\d{1,18}')
                OR NOT regexp_full_match(cells[4], '-?\d{1,18}')
                OR NOT regexp_full_match(cells[5], '-?\d{1,18}')
                OR NOT regexp_full_match(cells[6], '-?\d{1,18}(\.\d+)?')
                OR NOT regexp_full_match(cells[7], '-?\d{1,18}(\.\d+)?') THEN 'bad_value'
            ELSE 'ok' END AS status
    FROM data_lines
),
visits AS (
    SELECT DISTINCT file_name, day, cells[2] AS traffic_source,
        try_cast(cells[3] AS BIGINT) AS sessions,
        try_cast(cells[4:5] AS BIGINT[]) AS counts,
        try_cast(cells[6:7] AS DOUBLE[]) AS rates
    FROM judged
    WHERE status = 'ok' AND day IS NOT NULL AND traffic_source IS NOT NULL AND sessions >= 0
),
traffic AS (
    SELECT day, traffic_source, sum(sessions)::DOUBLE AS sessions
    FROM visits
    GROUP BY day, ROLLUP (traffic_source)
),
trade AS (
    SELECT order_date,
        coalesce(sum(quantity::DECIMAL(19, 0) * unit_price - discount_amount), 0)::DOUBLE AS sales
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        FROM shop_orders
    ) AS calendar(order_date)
    LEFT JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_date)
    LEFT JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
    GROUP BY ALL
)
SELECT traffic_source, (order_date - day)::INT AS lag_days, count(*) AS day_count,
    avg(sessions) AS mean_sessions, avg(sales) AS mean_sales,
    CASE WHEN min(sessions) < max(sessions) AND min(sales) < max(sales)
        THEN corr(sales, sessions) END AS correlation,
    CASE WHEN min(sessions) < max(sessions) THEN regr_slope(sales, sessions) END AS sales_per_session
FROM traffic JOIN trade ON order_date BETWEEN day AND day + 14
GROUP BY ALL
