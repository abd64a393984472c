-- Classical additive decomposition of each store's weekly revenue.
WITH days AS (
    SELECT *, (date_trunc('week', sale_date) + INTERVAL 6 DAY)::DATE AS week_end
    FROM (SELECT DISTINCT * FROM daily_ledger)
),
weeks AS (
    SELECT store_id,
        unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM days
    GROUP BY store_id
),
weekly AS (
    SELECT store_id, week_end, coalesce(sum(revenue), 0) AS observed
    FROM weeks
    LEFT JOIN days USING (store_id, week_end)
    GROUP BY ALL
),
trended AS (
    SELECT *, (row_number() OVER in_time - 1) % 52 AS phase,
        CASE WHEN count(*) OVER (PARTITION BY store_id) >= 104 THEN (
            sum(observed) OVER (in_time ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
            + (lag(observed, 26) OVER in_time + lead(observed, 26) OVER in_time) / 2
        ) / 52 END AS trend
    FROM weekly
    WINDOW in_time AS (PARTITION BY store_id ORDER BY week_end)
),
seasons AS (
    SELECT store_id, phase,
        avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY store_id) AS seasonal
    FROM trended
    GROUP BY store_id, phase
)
SELECT store_id, week_end, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trended
JOIN seasons USING (store_id, phase)
