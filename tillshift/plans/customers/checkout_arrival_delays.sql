WITH arrivals AS (
    SELECT greatest(sent_at::DATE - (date_trunc('week', paid_at)::DATE + 6), 0)::INT AS days_after_week,
        count(DISTINCT checkout_id) AS checkout_count
    FROM checkouts
    WHERE paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, round(
    100000 * sum(checkout_count) OVER (ORDER BY days_after_week) // sum(checkout_count) OVER () * 0.001, 2
)::DOUBLE AS percent_complete
FROM arrivals
