SELECT region, round(1000 * sum(sales) // nullif(sum(transactions), 0) * 0.001, 2)::DOUBLE AS avg_transaction_size
FROM weekly_sales
GROUP BY region
