-- The cleaning rules for the relation `loan_text`, which the reader defines. `source` is the row as it came.
SELECT
    upper(trim(COLUMNS('^(loan_id|customer_id|branch_id)$$'), ' ')) AS "\1",
    array_to_string(list_transform(
        regexp_extract_all(trim(loan_product, ' '), '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
        lambda piece: if(regexp_matches(piece, '^[\p{L}\p{Nd}]'), upper(piece[1]) || lower(piece[2:]), piece)
    ), '') AS loan_product,
    TRY_CAST(regexp_extract(
        regexp_replace(COLUMNS('^(disbursement_date|maturity_date|delinquency_start_date)$$'), '^0000', 'x'),
        '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS "\1",
    TRY_CAST(regexp_extract(COLUMNS('^(loan_amount|installment_amount|outstanding_balance|amount_overdue)$$'),
        '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$$', 1) AS DECIMAL(12, 2)) AS "\1",
    TRY_CAST(regexp_extract(interest_rate,
        '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$$', 1) AS DECIMAL(5, 2)) AS interest_rate,
    TRY_CAST(regexp_extract(days_past_due,
        '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$$', 1) AS DECIMAL(6, 2)) AS days_past_due,
    loan_status,
    CASE
        WHEN regexp_full_match(default_flag, '[\s\v]*(?i:true)[\s\v]*') THEN 1
        WHEN regexp_full_match(default_flag, '[\s\v]*(?i:false)[\s\v]*') THEN 0
        WHEN abs(exact % 2) = 0.5 THEN TRY_CAST(trunc(exact) AS INTEGER)
        ELSE TRY_CAST(round(exact) AS INTEGER)
    END AS default_flag,
    source
FROM (
    SELECT *, TRY_CAST(regexp_extract(default_flag,
        '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$$', 1) AS DECIMAL(38, 26)) AS exact
    FROM loan_text
) AS source
