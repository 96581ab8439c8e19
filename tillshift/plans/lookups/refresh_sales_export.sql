SELECT * FROM sales_export
