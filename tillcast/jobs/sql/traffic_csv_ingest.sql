-- Every data line of the traffic files with its status and typed values.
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
)
SELECT file_name, line_no, status,
    CASE WHEN status = 'ok' THEN day END AS visit_date,
    CASE WHEN status = 'ok' THEN cells[2] END AS traffic_source,
    CASE WHEN status = 'ok' THEN cells[3]::BIGINT END AS sessions,
    CASE WHEN status = 'ok' THEN cells[4]::BIGINT END AS visitors,
    CASE WHEN status = 'ok' THEN cells[5]::BIGINT END AS page_views,
    CASE WHEN status = 'ok' THEN cells[6]::DOUBLE END AS bounce_rate,
    CASE WHEN status = 'ok' THEN cells[7]::DOUBLE END AS avg_seconds
FROM judged
