SELECT year, platform, (sum(sales) // nullif(sum(transactions), 0))::BIGINT AS avg_transaction_size
FROM clean_weekly_sales
GROUP BY ALL
ORDER BY year NULLS LAST, platform NULLS LAST
