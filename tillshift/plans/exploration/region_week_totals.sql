-- Each named region's sales in every week for which it has a dated row.
SELECT region, date_trunc('week', week_date)::DATE AS week_start, sum(sales) AS total
FROM clean_weekly_sales
WHERE region IS NOT NULL AND week_date IS NOT NULL
GROUP BY ALL
