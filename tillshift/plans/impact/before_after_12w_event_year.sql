WITH periods AS (
    SELECT sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM clean_weekly_sales
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36
)
SELECT earlier::BIGINT AS sales_before, later::BIGINT AS sales_after, (later - earlier)::BIGINT AS change,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS percent_change
FROM periods
