WITH reported AS (
    SELECT year, month_number, sum(sales)::BIGINT AS reported_sales FROM clean_weekly_sales GROUP BY ALL
), tills AS (
    SELECT year(strptime(week_date, '%d-%m-%y')) AS year, month(strptime(week_date, '%d-%m-%y')) AS month_number,
        sum(sales)::BIGINT AS till_sales
    FROM weekly_sales_from_checkouts
    GROUP BY ALL
)
SELECT reported.*, till_sales FROM reported JOIN tills USING (year, month_number)
