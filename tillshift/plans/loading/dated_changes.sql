-- The feed of corrections with its dates read.
WITH parts AS (
    SELECT *, regexp_extract(
        week_date, '^ *([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{2}) *$', ['d', 'm', 'y']
    ) AS part
    FROM weekly_sales_changes
)
SELECT * EXCLUDE (part, week_date), week_date AS week_date_text,
    try_cast(if(part.y >= '70', '19', '20') || part.y || '-' || part.m || '-' || part.d AS DATE) AS week_date
FROM parts
