WITH sums AS (
    SELECT this.region, this.week_start, this.total AS later,
        sum(other.total) FILTER (other.week_start = this.week_start - 7) AS previous_week,
        sum(other.total) FILTER (other.week_start = this.week_start - 364) AS earlier,
        sum(other.total) FILTER (other.week_start >= this.week_start - 21) AS four_weeks,
        sum(other.total) FILTER (year(other.week_start) = year(this.week_start)) AS year_so_far
    FROM region_week_totals AS this
    JOIN region_week_totals AS other ON other.region = this.region AND other.week_start <= this.week_start
    GROUP BY ALL
)
SELECT region, week_start, later::BIGINT AS total_sales, previous_week::BIGINT AS previous_week_sales,
    earlier::BIGINT AS last_year_sales, four_weeks::BIGINT AS four_week_sales,
    year_so_far::BIGINT AS year_to_date_sales,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS percent_vs_last_year
FROM sums
