SELECT sales, transactions, avg_transactions FROM clean_weekly_sales
