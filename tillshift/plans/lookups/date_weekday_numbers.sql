SELECT DISTINCT week_date, dayofweek(week_date)::INT AS day_of_week FROM dated_raw_sales
