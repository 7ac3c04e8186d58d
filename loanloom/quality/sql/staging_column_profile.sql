SELECT table_name, column_name, count(filename) AS row_count,
    count(filename) FILTER (raw_value IS NULL) AS null_rows,
    count(*) FILTER (trim(raw_value, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(raw_value, ' ') <> '' AND cleaned IS NULL) AS lost_rows,
    count(DISTINCT raw_value) AS distinct_raw, count(DISTINCT cleaned) AS distinct_clean
FROM (SELECT DISTINCT table_name, column_name FROM ${staged_cells} WHERE column_name <> 'filename') AS columns
LEFT JOIN ${cleaned_cells} AS cells USING (table_name, column_name)
GROUP BY ALL
