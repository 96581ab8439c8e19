SELECT * FROM clean_weekly_sales WHERE age_band <> 'Unknown' AND week_date < DATE '2020-06-15'
