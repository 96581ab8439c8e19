SELECT unnest(range(1, 53))::INT AS week_number
EXCEPT
SELECT week_number FROM clean_weekly_sales
