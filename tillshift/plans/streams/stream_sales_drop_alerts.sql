SELECT this.region, this.week_start, this.total::BIGINT AS total_sales, sum(past.total)::BIGINT AS baseline_sales
FROM region_week_totals AS this
JOIN region_week_totals AS past ON past.region = this.region AND this.week_start - past.week_start BETWEEN 7 AND 28
GROUP BY this.region, this.week_start, this.total
HAVING count(past.total) = 4 AND baseline_sales > 0 AND 5 * this.total < baseline_sales
