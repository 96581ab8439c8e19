SELECT dayofweek(week_date)::INT AS day_of_week, rpad(lower(dayname(week_date)), 9, ' ') AS day_name
FROM clean_weekly_sales
GROUP BY ALL
