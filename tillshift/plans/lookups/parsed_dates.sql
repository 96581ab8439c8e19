SELECT week_date_text, week_date FROM dated_raw_sales
