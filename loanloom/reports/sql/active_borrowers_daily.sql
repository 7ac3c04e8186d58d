SELECT CAST(day AS DATE) AS book_date, branch_id, count(*) AS loans,
    CAST(sum(coalesce(loan_amount, 0)) AS DECIMAL(22, 2)) AS amount,
    count(DISTINCT nullif(customer_id, '')) AS borrowers
FROM generate_series(DATE '2022-01-01', DATE '2025-11-30', INTERVAL 1 DAY) AS days(day)
JOIN ${fact_loans} AS facts ON disbursement_date <= day AND day < maturity_date
GROUP BY ALL
