SELECT week_date AS week, year AS calendar_year, region, platform,
    age_band || ' ' || demographic AS customer_group,
    transactions AS purchases, sales, avg_transactions AS sales_per_purchase
FROM clean_weekly_sales
