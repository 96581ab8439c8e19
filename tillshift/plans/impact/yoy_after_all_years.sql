WITH years AS (
    SELECT region, platform, age_band, demographic, sum(sales) AS pooled,
        sum(sales) FILTER (year = 2019) AS in_2019, sum(sales) FILTER (year = 2018) AS in_2018
    FROM clean_weekly_sales
    WHERE week_number BETWEEN 25 AND 36 AND region IS NOT NULL AND platform IS NOT NULL
    GROUP BY ALL
    HAVING list_has_all(list(DISTINCT year), [2018, 2019])
)
SELECT region, platform, age_band, demographic,
    pooled::BIGINT AS sale_12_week_after_change_2020,
    in_2019::BIGINT AS sale_12_week_after_change_2019,
    in_2018::BIGINT AS sale_12_week_after_change_2018,
    round(100000 * (pooled - in_2018) // nullif(in_2018, 0) * 0.001, 2)::DOUBLE
        AS per_cent_change_in_sales_since_2018,
    round(100000 * (pooled - in_2019) // nullif(in_2019, 0) * 0.001, 2)::DOUBLE
        AS per_cent_change_in_sales_since_2019
FROM years
