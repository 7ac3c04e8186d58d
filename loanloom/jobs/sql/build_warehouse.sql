SELECT table_name, row_count, distinct_keys, CAST(amount AS DECIMAL(22, 2)) AS total_amount
FROM (
    SELECT 'transformed.customers', count(*), count(DISTINCT customer_id), NULL FROM ${dim_customers}
    UNION ALL
    SELECT 'transformed.location', count(*), count(DISTINCT branch_id), NULL FROM ${dim_location}
    UNION ALL
    SELECT 'transformed.fact_tables', count(*), count(DISTINCT loan_id), sum(loan_amount) FROM ${fact_loans}
    UNION ALL
    SELECT 'analytics.analytics', count(*), count(DISTINCT loan_id), sum(disbursed_amt) FROM ${analytics_mart}
    UNION ALL
    SELECT 'analytics.ml_training', count(*), count(DISTINCT loan_id), sum(disbursed_amt) FROM ${ml_training}
    UNION ALL
    SELECT 'analytics.ml_testing', count(*), count(DISTINCT loan_id), sum(disbursed_amt) FROM ${ml_testing}
    UNION ALL
    SELECT 'analytics.ml_inference', count(*), count(DISTINCT loan_id), sum(disbursed_amt) FROM ${ml_inference}
) AS totals(table_name, row_count, distinct_keys, amount)
