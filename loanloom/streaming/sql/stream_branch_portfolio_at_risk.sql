SELECT branch_id, count(*) AS loans, CAST(sum(outstanding_balance) AS DECIMAL(22, 2)) AS balance,
    CAST(sum(if(days_late >= 1, outstanding_balance, 0)) AS DECIMAL(22, 2)) AS late_1,
    CAST(sum(if(days_late >= 30, outstanding_balance, 0)) AS DECIMAL(22, 2)) AS late_30,
    CAST(sum(if(days_late >= 60, outstanding_balance, 0)) AS DECIMAL(22, 2)) AS late_60,
    late_30 / balance AS ratio_30
FROM ${upsert_fact_loans}
WHERE outstanding_balance > 0
GROUP BY branch_id
