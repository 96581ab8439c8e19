WITH samples AS (
    SELECT region, week_number >= 25 AS is_after, count(*) AS n, sum(total) AS sold,
        (n * sum(total * total) - sold * sold) / (n * n * (n - 1)) AS mean_variance
    FROM observed_region_weeks
    WHERE year = 2020
    GROUP BY region, is_after
    HAVING n >= 2
), pairs AS (
    SELECT region, a, b, nullif(a.mean_variance + b.mean_variance, 0) AS variance
    FROM samples AS a JOIN samples AS b USING (region)
    WHERE b.is_after AND NOT a.is_after
)
SELECT region, a.n::INT AS weeks_before, b.n::INT AS weeks_after,
    a.sold / a.n AS mean_before, b.sold / b.n AS mean_after,
    (b.sold * a.n - a.sold * b.n) / (a.n * b.n) / sqrt(variance) AS t_statistic,
    variance ^ 2 / nullif(a.mean_variance ^ 2 / (a.n - 1) + b.mean_variance ^ 2 / (b.n - 1), 0)
        AS degrees_of_freedom
FROM pairs
