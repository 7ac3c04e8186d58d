WITH loan_text AS (FROM raw_loans)
SELECT loan_id, customer_id, branch_id, loan_product, disbursement_date, maturity_date, loan_amount, interest_rate,
    installment_amount, outstanding_balance, loan_status, days_past_due, amount_overdue, delinquency_start_date,
    default_flag
FROM ${typed_loans}
