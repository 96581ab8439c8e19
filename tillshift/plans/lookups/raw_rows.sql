SELECT * FROM weekly_sales
