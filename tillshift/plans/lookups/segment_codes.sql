SELECT raw_segment, regexp_replace(raw_segment, '^null$', 'Unknown') AS segment,
    coalesce(
        MAP {'1': 'Young Adults', '2': 'Middle Aged', '3': 'Retirees', '4': 'Retirees'}[raw_segment[-1]], 'Unknown'
    ) AS age_band,
    coalesce(MAP {'C': 'Couples', 'F': 'Families'}[raw_segment[1]], 'Unknown') AS demographic,
    count(*) AS row_count
FROM (SELECT segment AS raw_segment FROM weekly_sales)
GROUP BY raw_segment
