SELECT parent_area, count(*) AS region_count,
    sum(sale_12_week_after_change - sale_12_week_before_change)::BIGINT AS change
FROM impact_by_region JOIN sales_areas ON area = region
WHERE sale_12_week_after_change < sale_12_week_before_change
GROUP BY parent_area
