SELECT week_date_text, week_date, count(*) AS row_count FROM dated_raw_sales GROUP BY ALL
