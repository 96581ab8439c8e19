WITH losses AS (
    SELECT region, platform, segment, customer_type,
        sum(sales) FILTER (week_number < 25) - sum(sales) FILTER (week_number >= 25) AS lost
    FROM clean_weekly_sales
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36
        AND region || platform || segment || customer_type IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER worst_first AS loss_rank, sum(lost) OVER worst_first AS so_far, sum(lost) OVER () AS whole
    FROM losses
    WHERE lost > 0
    WINDOW worst_first AS (ORDER BY lost DESC)
)
SELECT region, platform, segment, customer_type, lost::BIGINT AS loss, loss_rank,
    so_far::BIGINT AS cumulative_loss,
    round(100000 * so_far // nullif(whole, 0) * 0.001, 2)::DOUBLE AS cumulative_percent
FROM ranked
