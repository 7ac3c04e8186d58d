SELECT payment_id, md5(loan_id) AS sur_loan_id, * EXCLUDE (payment_id)
FROM (
    SELECT DISTINCT payment_id, upper(trim(loan_id, ' ')) AS loan_id, lower(trim(entry_type, ' ')) AS entry_type,
        TRY_CAST(regexp_extract(regexp_replace(paid_on, '^0000', 'x'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)
            AS paid_on,
        TRY_CAST(regexp_extract(COLUMNS('^(amount|principal)$$'),
            '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$$', 1) AS DECIMAL(12, 2)) AS "\1"
    FROM loan_payments
    WHERE reverses_id IS NULL
        AND payment_id NOT IN (SELECT reverses_id FROM loan_payments WHERE reverses_id IS NOT NULL)
)
WHERE loan_id <> '' AND paid_on IS NOT NULL AND amount > 0 AND entry_type IN ('repayment', 'recovery', 'write_off')
