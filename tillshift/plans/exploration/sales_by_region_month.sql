SELECT region, year, rpad(lower(monthname(min(week_date))), 9, ' ') AS month, sum(sales)::BIGINT AS total_sales
FROM clean_weekly_sales
GROUP BY region, year, month_number
ORDER BY region NULLS LAST, min(week_date) NULLS LAST
