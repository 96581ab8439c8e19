SELECT sum(sales)::BIGINT AS total_sales, sum(transactions)::BIGINT AS total_transactions FROM weekly_sales
