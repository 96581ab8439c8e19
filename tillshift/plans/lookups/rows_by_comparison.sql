SELECT *, 4 AS weeks FROM rows_near_change_week WHERE year = 2020
UNION ALL
SELECT *, 12 FROM freeze_comparison_rows WHERE year = 2020
