SELECT sales, round(1000 * sales::HUGEINT // 7 * 0.001, 2)::DOUBLE AS sales_per_day FROM weekly_sales
