SELECT DISTINCT week_date, year FROM clean_weekly_sales
