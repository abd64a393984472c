-- The narrowest type that fits all values of each column of each file.
WITH split AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM traffic_csv_lines
    WHERE line <> ''
),
headers AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS column_name,
        generate_subscripts(fields, 1) AS column_no
    FROM split
    WHERE line_no = 1
),
cells AS (
    SELECT headers.*, line_no,
        CASE WHEN fields[column_no] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN')
            THEN fields[column_no] END AS cell
    FROM headers
    LEFT JOIN split ON split.file_name = headers.file_name AND line_no <> 1 AND len(fields) = width
)
SELECT file_name, column_no::INT AS column_no, column_name,
    CASE WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '-?\d{1,18}')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?\d{1,18}(\.\d+)?')) THEN 'float'
        WHEN count(cell) = count(
            CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
                THEN try_strptime(cell, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END
        ) THEN 'date'
        ELSE 'text' END AS inferred_type,
    count(line_no) - count(cell) AS missing_count,
    count(cell) AS value_count
FROM cells
GROUP BY file_name, column_no, column_name
