WITH early_loans AS (FROM loan_updates WHERE received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
early_customers AS (FROM customer_updates WHERE received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
marts AS (
    SELECT DATE '2026-01-01' AS run_date, *
    FROM (
        WITH loan_updates AS (FROM early_loans), customer_updates AS (FROM early_customers)
        FROM ${incremental_mart_refresh}
    )
    UNION ALL
    SELECT DATE '2026-04-01', * FROM ${incremental_mart_refresh}
), assigned AS (
    SELECT *, default_status AS target_default,
        CASE
            WHEN disbursement_year BETWEEN 2022 AND 2024 THEN 'training'
            WHEN disbursement_year = 2025 AND disbursement_date <= run_date - INTERVAL 6 MONTH THEN 'testing'
            WHEN disbursement_year = 2025 AND disbursement_month = 11 AND default_status = 0 THEN 'inference'
        END AS dataset
    FROM marts
)
SELECT run_date, dataset, fact_customer_id, dim_customer_id, fact_branch_id, dim_branch_id, loan_id, loan_product,
    disbursement_date, disbursed_amt, outstanding_bal, interest_rate, gender, marital_status, employment_status,
    income_bracket, region, branch_type,
    if(dataset = 'inference', NULL, COLUMNS('^(days_late|par_[0-9]+|target_default)$$')) AS "\1",
    disbursement_month, disbursement_year
FROM assigned
WHERE dataset IS NOT NULL
