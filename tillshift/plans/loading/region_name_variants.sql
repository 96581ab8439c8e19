SELECT region,
    first(region) OVER (PARTITION BY upper(trim(region, ' ')) ORDER BY count(*) DESC, region) AS usual_spelling,
    count(*) AS row_count, sum(sales)::BIGINT AS total_sales
FROM weekly_sales
GROUP BY region
QUALIFY region <> usual_spelling
