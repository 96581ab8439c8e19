WITH years AS (
    SELECT if(week_number < 25, 'before', 'after') AS period, region, platform, age_band, demographic,
        sum(sales) FILTER (year = 2020) AS in_2020, sum(sales) FILTER (year = 2019) AS in_2019,
        sum(sales) FILTER (year = 2018) AS in_2018
    FROM clean_weekly_sales
    WHERE week_number BETWEEN 13 AND 36 AND region IS NOT NULL AND platform IS NOT NULL
    GROUP BY ALL
    HAVING list_has_all(list(DISTINCT year), [2018, 2019, 2020])
)
SELECT period, region, platform, age_band, demographic,
    in_2020::BIGINT AS sales_2020, in_2019::BIGINT AS sales_2019, in_2018::BIGINT AS sales_2018,
    round(100000 * (in_2020 - in_2018) // nullif(in_2018, 0) * 0.001, 2)::DOUBLE AS percent_change_since_2018,
    round(100000 * (in_2020 - in_2019) // nullif(in_2019, 0) * 0.001, 2)::DOUBLE AS percent_change_since_2019
FROM years
