WITH purchases AS (
    SELECT DISTINCT *, date_trunc('week', paid_at)::DATE AS week_start, sent_at >= week_start + 10 AS is_late
    FROM checkouts
    WHERE paid_at IS NOT NULL
)
SELECT week_start, region, platform,
    count(*) FILTER (NOT is_late) AS transactions,
    coalesce(sum(amount_cents) FILTER (NOT is_late), 0)::BIGINT AS total_cents,
    count(*) FILTER (is_late) AS late_transactions,
    coalesce(sum(amount_cents) FILTER (is_late), 0)::BIGINT AS late_cents
FROM purchases
GROUP BY ALL
