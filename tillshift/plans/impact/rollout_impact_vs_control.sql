WITH pilots AS (
    SELECT event_id, region, min(start_date) AS start_date, date_trunc('week', min(start_date))::DATE AS monday,
        7 * any_value(width_weeks)::BIGINT AS span
    FROM event_rollouts JOIN business_events USING (event_id)
    WHERE region IS NOT NULL AND start_date IS NOT NULL AND width_weeks >= 1
    GROUP BY event_id, region
), outside AS (
    SELECT event.event_id, week_start, sum(total) AS total
    FROM business_events AS event JOIN region_week_totals AS sale ON width_weeks >= 1
    WHERE NOT EXISTS (
        SELECT 1 FROM event_rollouts AS entry WHERE entry.event_id = event.event_id AND entry.region = sale.region
    )
    GROUP BY ALL
), sums AS (
    SELECT event_id, region, start_date,
        (SELECT sum(total) FROM region_week_totals AS own
            WHERE own.region = pilots.region AND monday - week_start BETWEEN 1 AND span) AS earlier,
        (SELECT sum(total) FROM region_week_totals AS own
            WHERE own.region = pilots.region AND week_start - monday BETWEEN 0 AND span - 1) AS later,
        (SELECT sum(total) FROM outside
            WHERE outside.event_id = pilots.event_id AND monday - week_start BETWEEN 1 AND span) AS rest_earlier,
        (SELECT sum(total) FROM outside
            WHERE outside.event_id = pilots.event_id AND week_start - monday BETWEEN 0 AND span - 1) AS rest_later
    FROM pilots
)
SELECT event_id, region, start_date, earlier::BIGINT AS sales_before, later::BIGINT AS sales_after,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS percent_change,
    rest_earlier::BIGINT AS control_before, rest_later::BIGINT AS control_after,
    round(100000 * (rest_later - rest_earlier) // nullif(rest_earlier, 0) * 0.001, 2)::DOUBLE AS control_percent
FROM sums
