WITH loan_text AS (FROM loan_extracts)
SELECT loan_id, extract_date, CAST(dense_rank() OVER (ORDER BY extract_date) AS INTEGER) AS extract_no,
    * EXCLUDE (loan_id, extract_date),
    CASE
        WHEN days_late >= 60 THEN 'par_90'
        WHEN days_late >= 30 THEN 'par_60'
        WHEN days_late >= 1 THEN 'par_30'
        WHEN days_late < 1 THEN 'par_0'
        ELSE 'unknown'
    END AS bucket
FROM (
    SELECT loan_id, source.extract_date, max(customer_id) AS customer_id, max(branch_id) AS branch_id,
        max(loan_product) AS loan_product, max(disbursement_date) AS disbursement_date,
        max(loan_amount) AS loan_amount, max(outstanding_balance) AS outstanding_balance, max(days_late) AS days_late
    FROM ${keyed_loans}
    GROUP BY ALL
)
