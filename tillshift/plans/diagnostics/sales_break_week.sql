WITH seen AS (
    SELECT * FROM observed_region_weeks WHERE year = 2020
), splits AS (
    SELECT cut.region, cut.week_number AS break_week,
        count(*) FILTER (seen.week_number < cut.week_number) AS n1,
        count(*) FILTER (seen.week_number >= cut.week_number) AS n2,
        sum(seen.total) FILTER (seen.week_number < cut.week_number) AS s1,
        sum(seen.total) FILTER (seen.week_number >= cut.week_number) AS s2
    FROM seen AS cut JOIN seen USING (region)
    GROUP BY ALL
), scored AS (
    -- The squared error is least where s1^2 / n1 + s2^2 / n2, kept here as a fraction, is greatest.
    SELECT *, s1 * s1 * n2 + s2 * s2 * n1 AS above, n1 * n2 AS below FROM splits WHERE least(n1, n2) >= 3
)
SELECT region, break_week, s1 / n1 AS mean_before, s2 / n2 AS mean_after
FROM scored AS this
WHERE NOT EXISTS (
    SELECT 1 FROM scored AS other
    WHERE other.region = this.region AND other.above * this.below > this.above * other.below
)
QUALIFY break_week = min(break_week) OVER (PARTITION BY region)
