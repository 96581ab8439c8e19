SELECT region, platform, age_band, demographic, sum(sales)::BIGINT AS total_sales
FROM clean_weekly_sales
GROUP BY ALL
