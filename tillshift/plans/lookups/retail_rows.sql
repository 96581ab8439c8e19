SELECT * FROM clean_weekly_sales WHERE platform = 'Retail'
