SELECT platform, sum(transactions)::BIGINT AS count_of_transactions FROM weekly_sales GROUP BY ALL
