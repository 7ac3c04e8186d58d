SELECT dim_branch_id AS branch_id, loan_product, count(*) AS loans,
    CAST(sum(if(par_0 IS NULL, 0, outstanding_bal)) AS DECIMAL(22, 2)) AS balance_par_0,
    CAST(sum(if(par_30 IS NULL, 0, outstanding_bal)) AS DECIMAL(22, 2)) AS balance_par_30,
    CAST(sum(if(par_60 IS NULL, 0, outstanding_bal)) AS DECIMAL(22, 2)) AS balance_par_60,
    CAST(sum(if(par_90 IS NULL, 0, outstanding_bal)) AS DECIMAL(22, 2)) AS balance_par_90,
    CAST(sum(if(days_late IS NULL, outstanding_bal, 0)) AS DECIMAL(22, 2)) AS balance_unknown,
    CAST(sum(coalesce(amount_overdue, 0)) AS DECIMAL(22, 2)) AS overdue,
    weighted_avg(if(days_late >= 1, days_late, NULL)::DOUBLE, if(days_late >= 1, outstanding_bal, NULL))
        AS weighted_days_late
FROM ${analytics_mart}
WHERE outstanding_bal > 0
GROUP BY ALL
