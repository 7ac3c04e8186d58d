WITH loan_text AS (SELECT DISTINCT * FROM loan_updates)
SELECT source.update_id, source.changed_at, loan_id, customer_id, branch_id, loan_product, outstanding_balance,
    days_late, if(days_late >= 60, 1, 0) AS default_status, gender, employment_status, income_bracket, branch_name,
    offices.region
FROM ${keyed_loans} AS updates
JOIN ${dim_customers} AS borrowers USING (customer_id)
JOIN ${dim_location} AS offices USING (branch_id)
