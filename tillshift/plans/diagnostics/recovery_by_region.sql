WITH usual AS (
    SELECT region, sum(total) AS sold, count(*) AS weeks
    FROM observed_region_weeks
    WHERE year = 2020 AND week_number < 25
    GROUP BY region
), later AS (
    SELECT * FROM observed_region_weeks WHERE year = 2020 AND week_number >= 25
), lowest AS (
    SELECT * FROM later QUALIFY row_number() OVER (PARTITION BY region ORDER BY total, week_number) = 1
)
SELECT region, week_number AS lowest_week,
    round(100000 * (total * weeks - sold) // sold * 0.001, 2)::DOUBLE AS lowest_percent,
    total * weeks < sold AS fell,
    (
        SELECT min(later.week_number) FROM later
        WHERE later.region = lowest.region AND later.week_number >= lowest.week_number
            AND later.total * weeks >= sold AND lowest.total * weeks < sold
    ) AS recovered_week
FROM lowest JOIN usual USING (region)
WHERE sold > 0
