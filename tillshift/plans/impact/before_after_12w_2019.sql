SELECT sales_before AS sale_12_week_before_change_2019, sales_after AS sale_12_week_after_change_2019,
    percent_change AS percent_change_before_and_after
FROM before_after_by_year
WHERE weeks = 12 AND year = 2019
