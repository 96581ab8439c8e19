SELECT year, platform,
    round(1000 * sum(sales) // nullif(sum(transactions), 0) * 0.001, 2)::DOUBLE AS avg_transaction_size
FROM clean_weekly_sales
GROUP BY ALL
ORDER BY year NULLS LAST, platform NULLS LAST
