SELECT value AS region, sales_before AS sale_12_week_before_change,
    sales_after AS sale_12_week_after_change, percent_change
FROM impact_ranking
WHERE dimension = 'region'
