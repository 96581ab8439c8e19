SELECT week_number::INT AS week_number, count(week_date) AS row_count
FROM range(1, 53) AS weeks (week_number) LEFT JOIN clean_weekly_sales USING (week_number)
GROUP BY ALL
