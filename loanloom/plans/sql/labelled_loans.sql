SELECT fact_customer_id, dim_customer_id, fact_branch_id, dim_branch_id, loan_id, loan_product, disbursement_date,
    disbursed_amt, outstanding_bal, interest_rate, gender, marital_status, employment_status, income_bracket, region,
    branch_type, days_late, par_0, par_30, par_60, par_90, default_status AS target_default, disbursement_month,
    disbursement_year
FROM ${analytics_mart}
