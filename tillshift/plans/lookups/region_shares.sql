SELECT region, sum(sales)::BIGINT AS total_sales,
    round(100000 * sum(sales) // nullif(sum(sum(sales)) OVER (), 0) * 0.001, 2)::DOUBLE AS percent_of_sales
FROM weekly_sales
GROUP BY region
