WITH purchases AS (
    SELECT DISTINCT checkout_id, customer_id, date_trunc('week', paid_at)::DATE AS week_start, amount_cents
    FROM checkouts
    WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL
), joined AS (
    SELECT customer_id, min(week_start) AS cohort_week FROM purchases GROUP BY ALL
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_customers FROM joined GROUP BY ALL
)
SELECT cohort_week, week_start, ((week_start - cohort_week) // 7)::INT AS weeks_since,
    week_start >= DATE '2020-06-15' AS is_after, cohort_customers, count(DISTINCT customer_id) AS active_customers,
    round(100000 * active_customers // cohort_customers * 0.001, 2)::DOUBLE AS retention_percent,
    coalesce(sum(amount_cents), 0)::BIGINT AS total_cents
FROM purchases JOIN joined USING (customer_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_start, cohort_customers
