WITH refreshed AS (
    SELECT * FROM merge_sales_changes WHERE change_id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM replace_uploaded_weeks AS held
    WHERE NOT EXISTS (
        SELECT 1 FROM stream_apply_changes AS fix
        WHERE fix.week_date = held.week_date
            AND fix.region IS NOT DISTINCT FROM held.region
            AND fix.platform IS NOT DISTINCT FROM held.platform
            AND fix.segment IS NOT DISTINCT FROM held.segment
            AND fix.customer_type IS NOT DISTINCT FROM held.customer_type
    )
), compared AS (
    SELECT 'impact_by_' || dimension AS report_name, value,
        sum(sales) FILTER (week_number < 25) AS earlier, sum(sales) FILTER (week_number >= 25) AS later
    FROM refreshed UNPIVOT (value FOR dimension IN (region, platform, age_band, demographic, customer_type))
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36
    GROUP BY dimension, value
    HAVING min(week_number) < 25 AND max(week_number) >= 25
)
SELECT report_name, value, earlier::BIGINT AS sale_12_week_before_change, later::BIGINT AS sale_12_week_after_change,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS percent_change
FROM compared
