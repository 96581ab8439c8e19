WITH periods AS (
    SELECT region, platform,
        (count(DISTINCT week_number) FILTER (week_number < 25 AND sales IS NOT NULL))::INT AS weeks_before,
        (count(DISTINCT week_number) FILTER (week_number >= 25 AND sales IS NOT NULL))::INT AS weeks_after,
        sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM clean_weekly_sales
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36 AND region IS NOT NULL AND platform IS NOT NULL
    GROUP BY ALL
)
SELECT region, platform, weeks_before, weeks_after, earlier::BIGINT AS sales_before, later::BIGINT AS sales_after,
    round(
        100000 * (later * weeks_before - earlier * weeks_after) // nullif(earlier * weeks_after, 0) * 0.001, 2
    )::DOUBLE AS weekly_percent_change
FROM periods
