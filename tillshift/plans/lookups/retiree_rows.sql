SELECT * FROM clean_weekly_sales WHERE segment IN ('C3', 'C4', 'F3', 'F4')
