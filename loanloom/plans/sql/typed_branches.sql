-- The cleaning rules for branches. `source` is the row as it came.
SELECT
    upper(trim(branch_id, ' ')) AS branch_id,
    array_to_string(list_transform(
        regexp_extract_all(trim(COLUMNS('^(branch_name|region|country|manager_name|branch_type)$$'), ' '),
            '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
        lambda piece: if(regexp_matches(piece, '^[\p{L}\p{Nd}]'), upper(piece[1]) || lower(piece[2:]), piece)
    ), '') AS "\1",
    TRY_CAST(regexp_extract(regexp_replace(opened_date, '^0000', 'x'),
        '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS opened_date,
    source
FROM raw_branches AS source
