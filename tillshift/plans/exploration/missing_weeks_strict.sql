SELECT region, unnest(range(1, 53))::INT AS week_number
FROM clean_weekly_sales
WHERE region IS NOT NULL
GROUP BY region
HAVING count(week_date) = count(*)
EXCEPT
SELECT region, week_number FROM clean_weekly_sales
