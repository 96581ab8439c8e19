WITH retail AS (
    SELECT * FROM clean_weekly_sales WHERE platform = 'Retail'
), wholes AS (
    SELECT region, year, sum(sales) AS whole FROM retail GROUP BY ALL
), parts AS (
    SELECT region, year, age_band, demographic, sum(sales) AS part
    FROM retail
    WHERE 'Unknown' NOT IN (age_band, demographic) AND sales IS NOT NULL
    GROUP BY ALL
)
SELECT region, year,
    (row_number() OVER (PARTITION BY region, year ORDER BY part DESC, age_band, demographic))::INT AS place,
    age_band, demographic, part::BIGINT AS total_sales,
    round(100000 * part // nullif(whole, 0) * 0.001, 2)::DOUBLE AS percent_of_retail
FROM parts JOIN wholes USING (region, year)
QUALIFY place <= 3
