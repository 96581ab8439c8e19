SELECT * FROM sales_by_month_name ORDER BY strptime(trim(month), '%B') NULLS LAST
