-- Each named region's sales in weeks 13-36 of each year, where it has a figure.
SELECT region, year, week_number, sum(sales) AS total
FROM clean_weekly_sales
WHERE week_number BETWEEN 13 AND 36 AND region IS NOT NULL AND sales IS NOT NULL
GROUP BY ALL
