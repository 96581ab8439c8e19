SELECT week_date, week_number, month_number, year FROM clean_weekly_sales
