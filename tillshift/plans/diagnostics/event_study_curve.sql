WITH weekly AS (
    SELECT platform, week_number - 25 AS week_offset,
        sum(sales) FILTER (year = 2020) AS event, sum(sales) FILTER (year < 2020) AS control
    FROM clean_weekly_sales
    WHERE year BETWEEN 2018 AND 2020 AND week_number BETWEEN 13 AND 36
    GROUP BY ALL
), bases AS (
    SELECT platform, sum(event) AS event_base, sum(control) AS control_base
    FROM weekly
    WHERE week_offset < 0
    GROUP BY platform
)
SELECT platform, week_offset, event::BIGINT AS event_sales, control::BIGINT AS control_sales,
    round(100000 * 12 * event // nullif(event_base, 0) * 0.001, 2)::DOUBLE AS event_index,
    round(100000 * 12 * control // nullif(control_base, 0) * 0.001, 2)::DOUBLE AS control_index
FROM weekly LEFT JOIN bases USING (platform)
WHERE platform IS NOT NULL
