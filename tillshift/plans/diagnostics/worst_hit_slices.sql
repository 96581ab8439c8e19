WITH choices AS (
    SELECT *, unnest([mask FOR mask IN range(1, 32) IF bit_count(mask) <= 3]) AS fixed
    FROM clean_weekly_sales
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36
), slices AS (
    SELECT fixed,
        if(fixed & 1 > 0, region, NULL) AS region,
        if(fixed & 2 > 0, platform, NULL) AS platform,
        if(fixed & 4 > 0, age_band, NULL) AS age_band,
        if(fixed & 8 > 0, demographic, NULL) AS demographic,
        if(fixed & 16 > 0, customer_type, NULL) AS customer_type,
        sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM choices
    GROUP BY ALL
)
SELECT region, platform, age_band, demographic, customer_type,
    earlier::BIGINT AS sales_before, later::BIGINT AS sales_after, (later - earlier)::BIGINT AS change,
    (rank() OVER (ORDER BY later - earlier))::INT AS loss_rank
FROM slices
WHERE later < earlier AND list_count([region, platform, age_band, demographic, customer_type]) = bit_count(fixed)
QUALIFY loss_rank <= 100
