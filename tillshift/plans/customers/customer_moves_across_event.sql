WITH usage AS (
    SELECT customer_id, paid_at >= '2020-06-15' AS is_after, platform,
        count(*) AS purchases, sum(amount_cents) AS cents
    FROM (SELECT DISTINCT * FROM checkouts)
    WHERE customer_id IS NOT NULL AND platform IS NOT NULL
        AND paid_at::DATE BETWEEN '2020-03-23' AND '2020-09-06'
    GROUP BY ALL
), periods AS (
    SELECT customer_id, is_after, first(platform ORDER BY purchases DESC, platform) AS main, sum(cents) AS cents
    FROM usage
    GROUP BY ALL
)
SELECT earlier.main AS platform_before, later.main AS platform_after, count(*) AS customers,
    coalesce(sum(earlier.cents), 0)::BIGINT AS cents_before, coalesce(sum(later.cents), 0)::BIGINT AS cents_after
FROM (SELECT * FROM periods WHERE NOT is_after) AS earlier
FULL JOIN (SELECT * FROM periods WHERE is_after) AS later USING (customer_id)
GROUP BY ALL
