SELECT region, total_sales
FROM region_shares
WHERE region IS NOT NULL AND region NOT IN (SELECT area FROM sales_areas)
