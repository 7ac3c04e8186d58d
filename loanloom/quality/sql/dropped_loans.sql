SELECT * EXCLUDE (customer_rows, branch_rows),
    CASE
        WHEN nullif(loan_id, '') IS NULL THEN 'no_loan_id'
        WHEN nullif(customer_id, '') IS NULL THEN 'no_customer_id'
        WHEN customer_rows = 0 THEN 'unknown_customer'
        WHEN nullif(branch_id, '') IS NULL THEN 'no_branch_id'
        ELSE 'unknown_branch'
    END AS reason
FROM ${matched_loans}
WHERE nullif(loan_id, '') IS NULL OR customer_rows * branch_rows = 0
