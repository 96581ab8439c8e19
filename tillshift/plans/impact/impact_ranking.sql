WITH labelled AS (
    SELECT week_number, sales,
        unnest(['region', 'platform', 'age_band', 'demographic', 'customer_type', 'segment']) AS dimension,
        unnest([region, platform, age_band, demographic, customer_type, segment]) AS value
    FROM clean_weekly_sales
    WHERE year = 2020 AND week_number BETWEEN 13 AND 36
), first_half AS (
    SELECT dimension, value, sum(sales) AS earlier FROM labelled WHERE week_number < 25 GROUP BY ALL
), second_half AS (
    SELECT dimension, value, sum(sales) AS later FROM labelled WHERE week_number >= 25 GROUP BY ALL
)
SELECT dimension, value,
    earlier::BIGINT AS sales_before, later::BIGINT AS sales_after, (later - earlier)::BIGINT AS change,
    round(100000 * (later - earlier) // nullif(earlier, 0) * 0.001, 2)::DOUBLE AS percent_change,
    (rank() OVER (PARTITION BY dimension ORDER BY percent_change NULLS LAST))::INT AS impact_rank
FROM first_half JOIN second_half USING (dimension, value)
