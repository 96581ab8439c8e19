SELECT
    (SELECT sum(sales)::BIGINT FROM weekly_sales WHERE platform = 'Retail') AS retail_sales,
    (SELECT sum(sales)::BIGINT FROM weekly_sales WHERE platform = 'Shopify') AS shopify_sales
