WITH winners AS (
    SELECT * EXCLUDE (changed_at, received_at)
    FROM ${usable_loan_updates}
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM ${fact_loans} WHERE loan_id NOT IN (SELECT loan_id FROM winners)
