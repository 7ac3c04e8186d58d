-- The mart over the relations `facts` and `borrowers`, which the reader defines.
SELECT customer_id AS fact_customer_id, customer_id AS dim_customer_id,
    branch_id AS fact_branch_id, branch_id AS dim_branch_id,
    loan_id, customer_name, gender, marital_status, employment_status, income_bracket,
    branch_name, offices.region, country, manager_name, branch_type,
    loan_product, disbursement_date, maturity_date,
    loan_amount AS disbursed_amt, outstanding_balance AS outstanding_bal,
    interest_rate, loan_status, days_late, par_0, par_30, par_60, par_90, amount_overdue, delinquency_start_date,
    CAST(par_90 IS NOT NULL AS INTEGER) AS default_status,
    CAST(if(outstanding_balance <> 0, 0, NULL) AS DECIMAL(17, 4)) AS portfolio_at_risk_ratio,
    CAST(year(disbursement_date) AS INTEGER) AS disbursement_year,
    CAST(month(disbursement_date) AS INTEGER) AS disbursement_month,
    dense_rank() OVER (ORDER BY date_trunc('month', disbursement_date) NULLS LAST) AS disbursement_month_rank
FROM facts
JOIN borrowers USING (customer_id)
JOIN ${dim_location} AS offices USING (branch_id)
