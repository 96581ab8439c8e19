WITH periods AS (
    SELECT sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM clean_weekly_sales
    WHERE week_number BETWEEN 21 AND 28
)
SELECT earlier::BIGINT AS sale_4_week_before, later::BIGINT AS sale_4_week_after,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS growth_or_decline_in_sales
FROM periods
