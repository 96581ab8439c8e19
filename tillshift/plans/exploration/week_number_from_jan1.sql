SELECT week_date, ((dayofyear(week_date) - 1) // 7 + 1)::INT AS week_number,
    week(week_date)::INT AS iso_week_number, count(*) AS row_count, sum(sales)::BIGINT AS total_sales
FROM dated_raw_sales
GROUP BY week_date
