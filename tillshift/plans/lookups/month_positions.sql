SELECT DISTINCT rpad(lower(monthname(week_date)), 9, ' ') AS month, month_number FROM clean_weekly_sales
