SELECT extract_date, loan_id,
    CASE WHEN NOT was_there THEN 'added' WHEN NOT is_there THEN 'removed' ELSE 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        CASE WHEN earlier.branch_id IS DISTINCT FROM later.branch_id THEN 'branch_id' END,
        CASE WHEN earlier.customer_id IS DISTINCT FROM later.customer_id THEN 'customer_id' END,
        CASE WHEN earlier.days_late IS DISTINCT FROM later.days_late THEN 'days_late' END,
        CASE WHEN earlier.disbursement_date IS DISTINCT FROM later.disbursement_date THEN 'disbursement_date' END,
        CASE WHEN earlier.loan_amount IS DISTINCT FROM later.loan_amount THEN 'loan_amount' END,
        CASE WHEN earlier.loan_product IS DISTINCT FROM later.loan_product THEN 'loan_product' END,
        CASE WHEN earlier.outstanding_balance IS DISTINCT FROM later.outstanding_balance THEN 'outstanding_balance' END)
    END AS changed_columns,
    CAST(now - was AS DECIMAL(22, 2)) AS balance_change
FROM ${position_pairs}
WHERE changed_columns IS DISTINCT FROM ''
