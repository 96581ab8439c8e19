WITH periods AS (
    SELECT platform, sum(transactions) FILTER (week_number < 25) AS earlier,
        sum(transactions) FILTER (week_number >= 25) AS later
    FROM clean_weekly_sales
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36 AND platform IS NOT NULL
    GROUP BY platform
    HAVING count(DISTINCT week_number < 25) = 2
)
SELECT platform, earlier::BIGINT AS transactions_before, later::BIGINT AS transactions_after,
    (later - earlier)::BIGINT AS change,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS percent_change
FROM periods
