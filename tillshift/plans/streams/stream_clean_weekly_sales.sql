SELECT * FROM clean_weekly_sales
