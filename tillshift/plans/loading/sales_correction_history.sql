WITH changed AS (
    SELECT DISTINCT week_date, region, platform, if(raw.segment = 'null', 'Unknown', raw.segment) AS segment,
        customer_type, change_id, change_type, changed_at AS valid_from,
        if(change_type = 'upsert', raw.transactions, NULL) AS transactions,
        if(change_type = 'upsert', raw.sales, NULL) AS sales
    FROM dated_changes AS raw
    WHERE week_date IS NOT NULL AND change_type IN ('upsert', 'delete')
), versions AS (
    SELECT * FROM changed
    UNION ALL BY NAME
    SELECT week_date, region, platform, segment, customer_type, 'reported' AS change_type,
        sum(transactions)::BIGINT AS transactions, sum(sales)::BIGINT AS sales
    FROM clean_weekly_sales
    GROUP BY week_date, region, platform, segment, customer_type
)
SELECT week_date, region, platform, segment, customer_type, (count(change_id) OVER in_order)::INT AS version,
    change_id, change_type, valid_from, lead(valid_from) OVER in_order AS valid_to, transactions, sales,
    if(change_id IS NULL, NULL, coalesce(sales, 0) - coalesce(lag(sales) OVER in_order, 0)) AS sales_change
FROM versions
WINDOW one_key AS (PARTITION BY week_date, region, platform, segment, customer_type),
    in_order AS (one_key ORDER BY valid_from NULLS FIRST, change_id)
QUALIFY count(change_id) OVER one_key > 0
