SELECT DISTINCT week_date, month_number FROM clean_weekly_sales
