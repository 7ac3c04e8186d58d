-- Fact rows for the relation `loan_text`, each with its `source` row. The long constant is the key of a null id.
SELECT md5(loan_id) AS sur_loan_id,
    coalesce(md5(customer_id), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS sur_customer_id,
    coalesce(md5(branch_id), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS sur_branch_id,
    loan_id, customer_id, branch_id, loan_product, disbursement_date, maturity_date, loan_amount, interest_rate,
    installment_amount, outstanding_balance, loan_status, days_past_due AS days_late,
    if(days_late < 1, days_late, NULL) AS par_0,
    if(days_late >= 1 AND days_late < 30, days_late, NULL) AS par_30,
    if(days_late >= 30 AND days_late < 60, days_late, NULL) AS par_60,
    if(days_late >= 60, days_late, NULL) AS par_90,
    amount_overdue, delinquency_start_date, default_flag, source
FROM ${typed_loans}
WHERE loan_id <> ''
