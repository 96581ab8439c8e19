SELECT rpad(lower(monthname(week_date)), 9, ' ') AS month, sum(sales)::BIGINT AS total_sales
FROM dated_raw_sales
GROUP BY ALL
