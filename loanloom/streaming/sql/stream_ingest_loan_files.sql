WITH loan_text AS ${delivered_loans}
SELECT source.delivery, branch_id, count(DISTINCT source.filename) AS files, count(*) AS loans,
    CAST(sum(coalesce(outstanding_balance, 0)) AS DECIMAL(22, 2)) AS balance,
    count(*) FILTER (days_late >= 1) AS late_loans
FROM ${keyed_loans}
GROUP BY ALL
