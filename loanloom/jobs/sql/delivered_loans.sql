SELECT
    fields[list_position(header, 'loan_id')] AS loan_id,
    fields[list_position(header, 'customer_id')] AS customer_id,
    fields[list_position(header, 'branch_id')] AS branch_id,
    fields[list_position(header, 'loan_product')] AS loan_product,
    fields[list_position(header, 'disbursement_date')] AS disbursement_date,
    fields[list_position(header, 'maturity_date')] AS maturity_date,
    fields[list_position(header, 'loan_amount')] AS loan_amount,
    fields[list_position(header, 'interest_rate')] AS interest_rate,
    fields[list_position(header, 'installment_amount')] AS installment_amount,
    fields[list_position(header, 'outstanding_balance')] AS outstanding_balance,
    fields[list_position(header, 'loan_status')] AS loan_status,
    fields[list_position(header, 'days_past_due')] AS days_past_due,
    fields[list_position(header, 'amount_overdue')] AS amount_overdue,
    fields[list_position(header, 'delinquency_start_date')] AS delinquency_start_date,
    fields[list_position(header, 'default_flag')] AS default_flag,
    filename,
    delivery
FROM ${accepted_records}
WHERE folder = 'fact_db'
