WITH shifted AS (
    SELECT region, week_start, total, unnest(range(-4, 4))::INT AS step FROM region_week_totals
), periods AS (
    SELECT region, week_start - 7 * step AS event_week,
        sum(total) FILTER (step < 0) AS earlier, sum(total) FILTER (step >= 0) AS later
    FROM shifted
    GROUP BY ALL
    HAVING count(total) = 8
)
SELECT region, event_week, earlier::BIGINT AS sales_before, later::BIGINT AS sales_after,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS percent_change,
    (rank() OVER (PARTITION BY region ORDER BY percent_change NULLS LAST))::INT AS drop_rank
FROM periods
