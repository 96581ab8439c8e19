SELECT * FROM clean_weekly_sales WHERE week_date = DATE '2020-06-15'
