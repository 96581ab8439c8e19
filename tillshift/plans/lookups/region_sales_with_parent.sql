SELECT region, total_sales, parent_area FROM region_shares JOIN sales_areas ON area = region
