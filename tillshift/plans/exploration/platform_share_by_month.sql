WITH parts AS (
    SELECT year, month_number, platform, sum(sales) AS part,
        sum(sum(sales)) OVER (PARTITION BY year, month_number) AS whole
    FROM clean_weekly_sales
    WHERE week_date IS NOT NULL
    GROUP BY year, month_number, platform
)
SELECT year, month_number, platform,
    round(100000 * part // nullif(whole, 0) * 0.001, 2)::DOUBLE AS percent_of_sales
FROM parts
