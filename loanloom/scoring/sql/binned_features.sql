-- One row for each row of the three data sets and each feature.
WITH training AS ${ml_training}, sorted AS (
    SELECT list_sort(list(disbursed_amt) FILTER (disbursed_amt IS NOT NULL)) AS amounts,
        list_sort(list(interest_rate) FILTER (interest_rate IS NOT NULL)) AS rates
    FROM training
), cuts AS (
    SELECT list_transform(range(1, 10), lambda k: amounts[(k * len(amounts) + 9) // 10]) AS amount_cuts,
        list_transform(range(1, 10), lambda k: rates[(k * len(rates) + 9) // 10]) AS rate_cuts
    FROM sorted
), loans AS (
    SELECT 'training' AS dataset, * FROM training
    UNION ALL BY NAME
    SELECT 'testing' AS dataset, * FROM ${ml_testing}
    UNION ALL BY NAME
    SELECT 'inference' AS dataset, * FROM ${ml_inference}
)
SELECT *
FROM (
    SELECT dataset, target_default, loan_product, gender, marital_status, employment_status, income_bracket, region,
        branch_type,
        if(loans.disbursed_amt IS NULL, NULL,
            len(list_filter(amount_cuts, lambda cut: cut < loans.disbursed_amt))::VARCHAR) AS disbursed_amt,
        if(loans.interest_rate IS NULL, NULL,
            len(list_filter(rate_cuts, lambda cut: cut < loans.interest_rate))::VARCHAR) AS interest_rate
    FROM loans, cuts
) UNPIVOT INCLUDE NULLS (bin FOR feature IN (COLUMNS(* EXCLUDE (dataset, target_default))))
