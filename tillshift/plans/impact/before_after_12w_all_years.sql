WITH periods AS (
    SELECT sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM clean_weekly_sales
    WHERE week_number BETWEEN 13 AND 36
)
SELECT earlier::BIGINT AS sale_12_week_before, later::BIGINT AS sale_12_week_after,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS growth_decline_in_sales
FROM periods
