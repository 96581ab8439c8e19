WITH periods AS (
    SELECT region, week_number >= 25 AS is_after, sum(transactions) AS bought, sum(sales) AS sold
    FROM clean_weekly_sales
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36 AND transactions IS NOT NULL AND sales IS NOT NULL
    GROUP BY ALL
    HAVING bought > 0
)
SELECT region, earlier.bought::BIGINT AS transactions_before, later.bought::BIGINT AS transactions_after,
    earlier.sold::BIGINT AS sales_before, later.sold::BIGINT AS sales_after,
    round(10 * (later.bought - earlier.bought) * earlier.sold // earlier.bought * 0.1)::BIGINT AS volume_effect,
    (later.sold - earlier.sold - volume_effect)::BIGINT AS size_effect
FROM periods AS earlier JOIN periods AS later USING (region)
WHERE later.is_after AND NOT earlier.is_after
