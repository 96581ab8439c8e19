-- DuckDB divides in floating point. Cutting a quotient off after three places first keeps ties exact.
SELECT
    week_date, week(week_date)::INT AS week_number, month(week_date)::INT AS month_number,
    year(week_date)::INT AS year, region, platform, if(raw.segment = 'null', 'Unknown', raw.segment) AS segment,
    coalesce(
        MAP {'1': 'Young Adults', '2': 'Middle Aged', '3': 'Retirees', '4': 'Retirees'}[raw.segment[-1]], 'Unknown'
    ) AS age_band,
    coalesce(MAP {'C': 'Couples', 'F': 'Families'}[raw.segment[1]], 'Unknown') AS demographic,
    customer_type, transactions, sales,
    round(1000 * sales::HUGEINT // nullif(transactions, 0) * 0.001, 2)::DECIMAL(23, 2) AS avg_transactions
FROM dated_raw_sales AS raw
