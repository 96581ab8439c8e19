SELECT file_id, count(*) AS line_count, bool_or(status = 'header') AS has_header,
    count(*) FILTER (status = 'ok') AS ok_lines, count(*) FILTER (status = 'bad_shape') AS bad_shape_lines,
    count(*) FILTER (status = 'bad_date') AS bad_date_lines,
    count(*) FILTER (status = 'bad_number') AS bad_number_lines,
    min(week_date) AS first_date, max(week_date) AS last_date, sum(sales)::BIGINT AS total_sales
FROM load_upload_files
GROUP BY file_id
