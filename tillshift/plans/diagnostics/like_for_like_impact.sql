WITH steady AS (
    SELECT region, week_number, sum(sales) AS sales
    FROM clean_weekly_sales
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36
        AND region || platform || segment || customer_type IS NOT NULL
    GROUP BY region, platform, segment, customer_type, week_number
    HAVING sum(sales) > 0
    QUALIFY count(*) OVER (PARTITION BY region, platform, segment, customer_type) = 24
), periods AS (
    SELECT region, count(*) // 24 AS series_count,
        sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM steady
    GROUP BY region
)
SELECT region, series_count, earlier::BIGINT AS sales_before, later::BIGINT AS sales_after,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS percent_change
FROM periods
