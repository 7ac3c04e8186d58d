SELECT table_name, filename, column_name, raw_value,
    CASE
        WHEN column_name = 'dob' OR ends_with(column_name, '_date')
            THEN if(regexp_matches(raw_value, '^\d{4}-\d\d-\d\d'), 'impossible_date', NULL)
        WHEN regexp_full_match(raw_value, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*') THEN 'overflow'
        WHEN NOT regexp_full_match(raw_value, '[\s\v]*') THEN 'not_a_number'
    END AS reason,
    count(*) AS occurrences
FROM ${cleaned_cells}
WHERE cleaned IS NULL AND reason IS NOT NULL
GROUP BY ALL
