SELECT region, total_sales, parent_area, count(DISTINCT event_id) AS events_piloted
FROM region_sales_with_parent JOIN event_rollouts USING (region)
GROUP BY ALL
