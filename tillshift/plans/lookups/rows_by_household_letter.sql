SELECT segment[1] AS first_character, count(*) AS row_count FROM weekly_sales GROUP BY ALL
