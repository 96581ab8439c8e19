WITH centred AS (
    SELECT week_date, region, platform, segment, customer_type, avg_transactions,
        quantile_disc(avg_transactions, 0.5) OVER series AS median_size
    FROM clean_weekly_sales
    WHERE avg_transactions IS NOT NULL
    WINDOW series AS (PARTITION BY region, platform, segment, customer_type)
)
SELECT *, (quantile_disc(abs(avg_transactions - median_size), 0.5) OVER peers)::DECIMAL(23, 2) AS median_deviation
FROM centred
WINDOW peers AS (PARTITION BY region, platform, segment, customer_type)
QUALIFY median_deviation > 0 AND abs(avg_transactions - median_size) > 10 * median_deviation
