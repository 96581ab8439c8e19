WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_date, region, platform, segment, customer_type, transactions, sales
    ) = 1 AS is_first
    FROM clean_weekly_sales
    WHERE week_date IS NOT NULL
)
SELECT week_date, region, platform, segment, customer_type,
    count(*) AS row_count, count(*) FILTER (is_first) AS distinct_rows,
    sum(sales)::BIGINT AS total_sales, (sum(sales) FILTER (is_first))::BIGINT AS distinct_sales
FROM copies
GROUP BY ALL
HAVING count(*) > 1
