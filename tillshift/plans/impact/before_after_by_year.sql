WITH grid (weeks, year) AS (
    VALUES (4, 2018), (4, 2019), (4, 2020), (12, 2018), (12, 2019), (12, 2020)
), periods AS (
    SELECT weeks, grid.year,
        sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM grid LEFT JOIN clean_weekly_sales AS sale
        ON sale.year = grid.year AND week_number BETWEEN 25 - weeks AND 24 + weeks
    GROUP BY ALL
)
SELECT weeks, year,
    earlier::BIGINT AS sales_before, later::BIGINT AS sales_after, (later - earlier)::BIGINT AS change,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS percent_change
FROM periods
