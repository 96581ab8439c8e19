SELECT DISTINCT week_date, rpad(lower(dayname(week_date)), 9, ' ') AS day_name FROM dated_raw_sales
