SELECT year, month_number, platform, sum(sales)::BIGINT AS total_sales
FROM clean_weekly_sales
GROUP BY ALL
ORDER BY ALL NULLS LAST
