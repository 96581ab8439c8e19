WITH periods AS (
    SELECT region, platform, year = 2020 AS is_event_year,
        sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM clean_weekly_sales
    WHERE year BETWEEN 2018 AND 2020 AND week_number BETWEEN 13 AND 36
    GROUP BY ALL
    HAVING earlier > 0 AND later > 0
)
SELECT region, platform, event.earlier::BIGINT AS sales_before, event.later::BIGINT AS sales_after,
    control.earlier::BIGINT AS control_before, control.later::BIGINT AS control_after,
    round(10 * event.earlier * control.later // control.earlier * 0.1)::BIGINT AS expected_after,
    sales_after - expected_after AS sales_effect,
    round(100000 * sales_effect::HUGEINT // nullif(expected_after, 0) * 0.001, 2)::DOUBLE AS percent_effect
FROM periods AS event JOIN periods AS control USING (region, platform)
WHERE event.is_event_year AND NOT control.is_event_year
