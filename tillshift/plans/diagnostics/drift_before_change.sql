WITH gaps AS (
    SELECT region, week_number, ln(sum(total) FILTER (year = 2020) / sum(total) FILTER (year < 2020)) AS gap
    FROM observed_region_weeks
    WHERE year BETWEEN 2018 AND 2020 AND week_number < 25 AND total > 0
    GROUP BY ALL
    HAVING count(*) = 3
), trends AS (
    SELECT region, count(*) AS weeks, covar_pop(gap, week_number) / var_pop(week_number) AS slope
    FROM gaps
    GROUP BY region
    HAVING weeks >= 3
)
SELECT region, weeks, 100 * (exp(slope) - 1) AS percent_per_week, 100 * (exp(12 * slope) - 1) AS percent_bias
FROM trends
