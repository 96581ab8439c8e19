WITH checks AS (
    SELECT sales,
        week_date_text IS NULL AS date_null,
        week_date_text IS NOT NULL AND week_date IS NULL AS date_unreadable,
        isodow(week_date) <> 1 AS date_not_monday,
        year(week_date) NOT BETWEEN 2018 AND 2020 AS year_unexpected,
        coalesce(region, '') = '' AS region_missing,
        coalesce(platform, '') NOT IN ('Retail', 'Shopify') AS platform_unexpected,
        NOT regexp_full_match(coalesce(segment, ''), '[CF][1-4]|null') AS segment_unexpected,
        coalesce(customer_type, '') NOT IN ('New', 'Existing', 'Guest') AS customer_type_unexpected,
        transactions IS NULL OR sales IS NULL AS figure_null,
        transactions < 0 OR sales < 0 AS figure_negative,
        transactions = 0 AS transactions_zero
    FROM dated_raw_sales
    UNION ALL BY NAME
    SELECT 0 AS sales
)
SELECT rule_name, rule_name IN ('date_unreadable', 'transactions_zero') AS is_fatal,
    count(*) FILTER (is_broken) AS bad_rows, coalesce(sum(sales) FILTER (is_broken), 0)::BIGINT AS bad_sales
FROM checks UNPIVOT INCLUDE NULLS (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (sales))))
GROUP BY rule_name
