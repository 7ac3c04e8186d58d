SELECT loan_product, CAST(due AS DATE) AS due_month, count(*) AS installments,
    CAST(sum(installment_amount) AS DECIMAL(22, 2)) AS scheduled,
    CAST(sum(if(days_late >= 1, installment_amount, 0)) AS DECIMAL(22, 2)) AS at_risk,
    CAST(sum(if(due = date_trunc('month', maturity_date), outstanding_balance, 0)) AS DECIMAL(22, 2))
        AS maturing_balance
FROM (
    SELECT loan_product, installment_amount, days_late, maturity_date, outstanding_balance,
        unnest(generate_series(DATE '2025-12-01', maturity_date, INTERVAL 1 MONTH)) AS due
    FROM ${fact_loans}
    WHERE outstanding_balance > 0 AND installment_amount > 0
)
GROUP BY ALL
