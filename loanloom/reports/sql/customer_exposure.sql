SELECT customer_id, count(loan_id) AS loans, count(DISTINCT loan_product) AS products,
    CAST(sum(coalesce(loan_amount, 0)) AS DECIMAL(22, 2)) AS disbursed,
    CAST(sum(if(outstanding_balance > 0, outstanding_balance, 0)) AS DECIMAL(22, 2)) AS exposure,
    max(days_late) AS worst_days_late, min(disbursement_date) AS first_disbursement,
    max(disbursement_date) AS last_disbursement, if(count(par_90) > 0, 1, 0) AS in_default
FROM (SELECT DISTINCT customer_id FROM ${dim_customers}) AS borrowers
LEFT JOIN ${fact_loans} AS facts USING (customer_id)
GROUP BY customer_id
