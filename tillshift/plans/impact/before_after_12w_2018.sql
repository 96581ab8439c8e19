SELECT sales_before AS sale_12_week_before_change_2018, sales_after AS sale_12_week_after_change_2018,
    percent_change AS percent_change_before_and_after
FROM before_after_by_year
WHERE weeks = 12 AND year = 2018
