SELECT grouping(year, region, platform, segment, customer_type)::INT AS rolled_up,
    year, region, platform, segment, customer_type,
    sum(sales)::BIGINT AS total_sales, sum(transactions)::BIGINT AS total_transactions,
    round(1000 * sum(sales) // nullif(sum(transactions), 0) * 0.001, 2)::DOUBLE AS avg_transaction_size
FROM clean_weekly_sales
GROUP BY CUBE (year, region, platform, segment, customer_type)
HAVING count(*) > 0
