WITH RECURSIVE regions AS (
    SELECT region, sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM clean_weekly_sales
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36 AND region IS NOT NULL
    GROUP BY region
), belongs (region, area) AS (
    SELECT region, region FROM regions
    UNION
    SELECT region, parent_area FROM belongs JOIN sales_areas USING (area) WHERE parent_area IS NOT NULL
), areas AS (
    SELECT area, count(*) AS region_count, sum(earlier) AS earlier, sum(later) AS later
    FROM belongs JOIN regions USING (region)
    GROUP BY area
)
SELECT area, region_count, earlier::BIGINT AS sales_before, later::BIGINT AS sales_after,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS percent_change
FROM areas
