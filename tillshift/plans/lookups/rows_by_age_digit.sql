SELECT segment[-1] AS last_character, count(*) AS row_count FROM weekly_sales GROUP BY ALL
