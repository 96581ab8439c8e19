WITH reported AS (
    SELECT region, sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM clean_weekly_sales
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36 AND region IS NOT NULL
    GROUP BY region
), restated AS (
    SELECT region, sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM merge_sales_changes
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36 AND region IS NOT NULL
    GROUP BY region
)
SELECT region, a.earlier::BIGINT AS reported_before, a.later::BIGINT AS reported_after,
    round(100000 * (a.later - a.earlier) // nullif(a.earlier, 0) * 0.001, 2)::DOUBLE AS reported_percent,
    b.earlier::BIGINT AS restated_before, b.later::BIGINT AS restated_after,
    round(100000 * (b.later - b.earlier) // nullif(b.earlier, 0) * 0.001, 2)::DOUBLE AS restated_percent
FROM reported AS a FULL JOIN restated AS b USING (region)
