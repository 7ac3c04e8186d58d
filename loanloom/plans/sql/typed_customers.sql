-- The cleaning rules for the relation `customer_text`, which the reader defines. `source` is the row as it came.
SELECT
    upper(trim(COLUMNS('^(customer_id|gender)$$'), ' ')) AS "\1",
    array_to_string(list_transform(
        regexp_extract_all(trim(COLUMNS('^(customer_name|marital_status|employment_status|region)$$'), ' '),
            '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
        lambda piece: if(regexp_matches(piece, '^[\p{L}\p{Nd}]'), upper(piece[1]) || lower(piece[2:]), piece)
    ), '') AS "\1",
    TRY_CAST(regexp_extract(regexp_replace(dob, '^0000', 'x'),
        '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS dob,
    trim(income_bracket, ' ') AS income_bracket,
    CASE
        WHEN regexp_full_match(credit_score, '[\s\v]*(?i:true)[\s\v]*') THEN 1
        WHEN regexp_full_match(credit_score, '[\s\v]*(?i:false)[\s\v]*') THEN 0
        WHEN abs(exact % 2) = 0.5 THEN TRY_CAST(trunc(exact) AS INTEGER)
        ELSE TRY_CAST(round(exact) AS INTEGER)
    END AS credit_score,
    source
FROM (
    SELECT *, TRY_CAST(regexp_extract(credit_score,
        '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$$', 1) AS DECIMAL(38, 26)) AS exact
    FROM customer_text
) AS source
