SELECT *, week_number - 25 AS week_offset FROM clean_weekly_sales WHERE week_offset BETWEEN -12 AND 11
