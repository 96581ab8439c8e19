SELECT DISTINCT week_date, week_number FROM clean_weekly_sales
