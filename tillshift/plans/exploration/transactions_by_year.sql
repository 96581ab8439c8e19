SELECT year(week_date)::INT AS year, sum(transactions)::BIGINT AS total_transactions
FROM dated_raw_sales
GROUP BY ALL
