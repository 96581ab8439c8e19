SELECT region, total_sales
FROM region_shares
WHERE region IS NOT NULL
ORDER BY total_sales DESC NULLS FIRST, region
LIMIT 10
