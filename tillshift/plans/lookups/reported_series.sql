SELECT DISTINCT region, platform, segment, customer_type FROM clean_weekly_sales
