SELECT update_id, changed_at, loan_id, updates.customer_id, outstanding_balance, days_late,
    version_no, marital_status, employment_status, income_bracket, region, credit_score
FROM ${usable_loan_updates} AS updates
LEFT JOIN ${customer_history} AS versions ON versions.customer_id = updates.customer_id
    AND coalesce(valid_from, '-infinity') <= changed_at AND changed_at < coalesce(valid_to, 'infinity')
