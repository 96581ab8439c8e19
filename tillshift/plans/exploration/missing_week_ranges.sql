WITH present AS (
    SELECT region, week_start FROM region_week_totals WHERE week_start BETWEEN '2018-01-01' AND '2020-12-28'
), absent AS (
    SELECT region, DATE '2018-01-01' + 7 * unnest(range(157))::INT AS week_start FROM present GROUP BY region
    EXCEPT
    SELECT * FROM present
), runs AS (
    SELECT *, week_start - 7 * (row_number() OVER (PARTITION BY region ORDER BY week_start))::INT AS run
    FROM absent
)
SELECT region, min(week_start) AS first_week, max(week_start) AS last_week, count(*)::INT AS weeks_missing
FROM runs
GROUP BY region, run
