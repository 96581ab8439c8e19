WITH parts AS (
    SELECT platform, age_band, demographic, sum(sales) AS part, sum(sum(sales)) OVER () AS whole
    FROM clean_weekly_sales
    GROUP BY platform, age_band, demographic
)
SELECT age_band, demographic, part::BIGINT AS total_sales,
    round(100000 * part // nullif(whole, 0) * 0.001, 2)::DOUBLE AS percent_of_sales
FROM parts
WHERE platform = 'Retail' AND age_band <> 'Unknown'
QUALIFY row_number() OVER (ORDER BY part DESC NULLS FIRST, age_band, demographic) = 1
