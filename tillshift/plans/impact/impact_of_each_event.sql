WITH matched AS (
    SELECT event_id, region, sales, week_date >= date_trunc('week', event_date) AS is_after
    FROM business_events AS event JOIN clean_weekly_sales AS sale
        ON week_date - date_trunc('week', event_date)::DATE
            BETWEEN -7 * width_weeks::BIGINT AND 7 * width_weeks::BIGINT - 1
    WHERE region IS NOT NULL AND (event.platform IS NULL OR event.platform = sale.platform)
), periods AS (
    SELECT event_id, region, sum(sales) FILTER (NOT is_after) AS earlier, sum(sales) FILTER (is_after) AS later
    FROM matched
    GROUP BY ALL
    HAVING count(DISTINCT is_after) = 2
)
SELECT event_id, region, earlier::BIGINT AS sales_before, later::BIGINT AS sales_after,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS percent_change
FROM periods
