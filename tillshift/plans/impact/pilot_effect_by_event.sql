WITH pilots AS (
    SELECT event_id, sales_after AS sold,
        round(10 * sales_before::HUGEINT * control_after // control_before * 0.1)::BIGINT AS expected
    FROM rollout_impact_vs_control
    WHERE sales_before > 0 AND sales_after > 0 AND control_before > 0 AND control_after > 0
)
SELECT event_id, count(*) AS pilot_count, count(*) FILTER (sold < expected) AS pilots_hurt,
    sum(sold)::BIGINT AS sales_after, sum(expected)::BIGINT AS expected_after,
    sum(sold - expected)::BIGINT AS sales_effect,
    round(100000 * sum(sold - expected) // nullif(sum(expected), 0) * 0.001, 2)::DOUBLE AS percent_effect
FROM pilots
GROUP BY event_id
