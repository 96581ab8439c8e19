SELECT * FROM freeze_comparison_rows WHERE year = 2020 AND platform = 'Retail'
