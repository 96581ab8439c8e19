SELECT sales, transactions, sales // nullif(transactions, 0) AS whole_units FROM weekly_sales
