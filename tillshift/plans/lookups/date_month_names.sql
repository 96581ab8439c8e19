SELECT DISTINCT week_date, rpad(lower(monthname(week_date)), 9, ' ') AS month FROM dated_raw_sales
