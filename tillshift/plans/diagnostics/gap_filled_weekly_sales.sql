WITH seen AS (
    SELECT * FROM observed_region_weeks WHERE year = 2020
), grid AS (
    SELECT region, unnest(range(13, 37))::INT AS week_number FROM seen GROUP BY region
), neighbours AS (
    SELECT grid.*, low.total AS low_total, high.total AS high_total,
        grid.week_number - low.week_number AS since, high.week_number - grid.week_number AS until
    FROM grid
    ASOF LEFT JOIN seen AS low ON grid.region = low.region AND grid.week_number >= low.week_number
    ASOF LEFT JOIN seen AS high ON grid.region = high.region AND grid.week_number <= high.week_number
)
SELECT region, week_number,
    coalesce(
        round(10 * (low_total * until + high_total * since) // nullif(since + until, 0) * 0.1)::BIGINT,
        low_total::BIGINT,
        high_total::BIGINT
    ) AS filled_sales,
    since IS DISTINCT FROM 0 AS is_filled
FROM neighbours
