SELECT
    week_date, week(week_date)::INT AS week_number, month(week_date)::INT AS month_number,
    year(week_date)::INT AS year, region, platform, if(raw.segment = 'null', 'Unknown', raw.segment) AS segment,
    coalesce(
        MAP {'1': 'Young Adults', '2': 'Middle Aged', '3': 'Retirees', '4': 'Retirees'}[raw.segment[-1]], 'Unknown'
    ) AS age_band,
    coalesce(MAP {'C': 'Couples', 'F': 'Families'}[raw.segment[1]], 'Unknown') AS demographic,
    customer_type, transactions, sales,
    round(1000 * sales::HUGEINT // nullif(transactions, 0) * 0.001, 2)::DECIMAL(23, 2) AS avg_transactions,
    change_id
FROM stream_apply_changes AS raw
WHERE NOT is_deleted
UNION ALL BY NAME
SELECT * FROM clean_weekly_sales AS held
WHERE NOT EXISTS (
    SELECT 1 FROM stream_apply_changes AS fix
    WHERE fix.week_date = held.week_date
        AND fix.region IS NOT DISTINCT FROM held.region
        AND fix.platform IS NOT DISTINCT FROM held.platform
        AND fix.segment IS NOT DISTINCT FROM held.segment
        AND fix.customer_type IS NOT DISTINCT FROM held.customer_type
)
