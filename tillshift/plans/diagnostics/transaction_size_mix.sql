WITH periods AS (
    SELECT region, platform, week_number >= 25 AS is_after, sum(transactions) AS bought, sum(sales) AS sold
    FROM clean_weekly_sales
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36 AND transactions IS NOT NULL AND sales IS NOT NULL
    GROUP BY ALL
    HAVING bought > 0
), sizes AS (
    SELECT region, sum(earlier.sold) / sum(earlier.bought) AS size_before,
        sum(later.sold) / sum(later.bought) AS size_after,
        sum(earlier.sold / earlier.bought * later.bought) / sum(later.bought) AS remixed
    FROM periods AS earlier JOIN periods AS later USING (region, platform)
    WHERE later.is_after AND NOT earlier.is_after
    GROUP BY region
)
SELECT region, size_before, size_after, remixed - size_before AS mix_effect, size_after - remixed AS rate_effect
FROM sizes
