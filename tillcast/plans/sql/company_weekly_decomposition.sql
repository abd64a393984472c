-- Classical additive decomposition of the company's weekly revenue and cost.
WITH days AS (
    SELECT *, (date_trunc('week', sale_date) + INTERVAL 6 DAY)::DATE AS week_end
    FROM (SELECT DISTINCT * FROM daily_ledger)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (revenue, cogs))
),
weeks AS (
    SELECT measure,
        unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM days
    GROUP BY measure
),
weekly AS (
    SELECT measure, week_end, coalesce(sum(amount), 0) AS observed
    FROM weeks
    LEFT JOIN days USING (measure, week_end)
    GROUP BY ALL
),
trended AS (
    SELECT *, (row_number() OVER in_time - 1) % 52 AS phase,
        CASE WHEN count(*) OVER (PARTITION BY measure) >= 104 THEN (
            sum(observed) OVER (in_time ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
            + (lag(observed, 26) OVER in_time + lead(observed, 26) OVER in_time) / 2
        ) / 52 END AS trend
    FROM weekly
    WINDOW in_time AS (PARTITION BY measure ORDER BY week_end)
),
seasons AS (
    SELECT measure, phase,
        avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY measure) AS seasonal
    FROM trended
    GROUP BY measure, phase
)
SELECT measure, week_end, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trended
JOIN seasons USING (measure, phase)
