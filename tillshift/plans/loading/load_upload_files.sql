WITH unmarked AS (
    SELECT line_id, file_id, if(starts_with(line_text, chr(65279)), line_text[2:], line_text) AS line,
        '^' || repeat('("(?:[^"]|"")*"|[^,"]*),', 6) || '("(?:[^"]|"")*"|[^,"]*)$' AS shape
    FROM upload_lines
), captured AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS quoted FROM unmarked
), split AS (
    SELECT *, [nullif(if(starts_with(q, '"'), replace(q[2:-2], '""', '"'), q), '') FOR q IN quoted] AS field
    FROM captured
), dated AS (
    SELECT *,
        regexp_extract(field[1], '^ *([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{2}) *$', ['d', 'm', 'y']) AS part,
        try_cast(
            if(part['y'] >= '70', '19', '20') || part['y'] || '-' || part['m'] || '-' || part['d'] AS DATE
        ) AS day
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN line = 'week_date,region,platform,segment,customer_type,transactions,sales' THEN 'header'
        WHEN NOT regexp_matches(line, shape) THEN 'bad_shape'
        WHEN field[1] IS NOT NULL AND day IS NULL THEN 'bad_date'
        WHEN NOT regexp_full_match(field[6], '-?[0-9]{1,18}') THEN 'bad_number'
        WHEN NOT regexp_full_match(field[7], '-?[0-9]{1,18}') THEN 'bad_number'
        ELSE 'ok'
    END AS status
    FROM dated
), good AS (
    SELECT line_id, day AS week_date, field[2] AS region, field[3] AS platform, field[4] AS segment,
        field[5] AS customer_type, try_cast(field[6] AS BIGINT) AS transactions,
        try_cast(field[7] AS BIGINT) AS sales
    FROM judged
    WHERE status = 'ok'
)
SELECT line_id, file_id, status, good.* EXCLUDE (line_id)
FROM judged LEFT JOIN good USING (line_id)
