WITH months AS (
    SELECT region, year, month_number,
        coalesce(sum(sales) FILTER (platform = 'Retail'), 0) AS retail,
        coalesce(sum(sales) FILTER (platform = 'Shopify'), 0) AS shopify,
        coalesce(sum(sales), 0) AS whole
    FROM clean_weekly_sales
    WHERE region IS NOT NULL AND week_date IS NOT NULL
    GROUP BY ALL
)
SELECT region, year, month_number, retail::BIGINT AS retail_sales, shopify::BIGINT AS shopify_sales,
    (whole - retail - shopify)::BIGINT AS other_sales,
    round(100000 * retail // nullif(whole, 0) * 0.001, 2)::DOUBLE AS retail_percent,
    round(100000 * shopify // nullif(whole, 0) * 0.001, 2)::DOUBLE AS shopify_percent
FROM months
