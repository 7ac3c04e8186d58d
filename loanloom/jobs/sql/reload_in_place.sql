-- All deliveries go through one mart, kept apart by a prefix on their ids.
WITH deliveries AS (
    SELECT delivery, count(DISTINCT folder) = 3 AS complete,
        max(if(count(DISTINCT folder) = 3, delivery, NULL)) OVER (ORDER BY delivery) AS loaded
    FROM ${loadable_files}
    GROUP BY delivery
), raw_loans AS (
    SELECT * REPLACE (
        md5(delivery) || nullif(trim(loan_id, ' '), '') AS loan_id,
        md5(delivery) || nullif(trim(customer_id, ' '), '') AS customer_id,
        md5(delivery) || nullif(trim(branch_id, ' '), '') AS branch_id)
    FROM ${delivered_loans}
), raw_customers AS (
    SELECT * REPLACE (md5(delivery) || nullif(trim(customer_id, ' '), '') AS customer_id) FROM ${delivered_customers}
), raw_branches AS (
    SELECT * REPLACE (md5(delivery) || nullif(trim(branch_id, ' '), '') AS branch_id) FROM ${delivered_branches}
)
SELECT delivery, attempt, if(complete, if(attempt = 1, 'rebuilt', 'unchanged'), 'failed') AS outcome,
    (SELECT count(*) FROM raw_loans WHERE raw_loans.delivery = loaded) AS staged_loans,
    count(loan_id) AS mart_rows,
    CAST(coalesce(sum(outstanding_bal), 0) AS DECIMAL(22, 2)) AS mart_balance,
    count(*) FILTER (default_status = 1) AS mart_defaults,
    count(*) FILTER (disbursement_year BETWEEN 2022 AND 2024) AS training_rows,
    count(*) FILTER (disbursement_date BETWEEN DATE '2025-01-01' AND DATE '2025-05-30') AS testing_rows,
    count(*) FILTER (disbursement_year = 2025 AND disbursement_month = 11 AND default_status = 0) AS inference_rows
FROM deliveries
CROSS JOIN (VALUES (1), (2)) AS attempts (attempt)
LEFT JOIN ${analytics_mart} ON lower(loan_id[:32]) = md5(loaded)
GROUP BY delivery, attempt, complete, loaded
