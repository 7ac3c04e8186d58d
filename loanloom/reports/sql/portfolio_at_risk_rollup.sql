SELECT CAST(3 - grouping(country) - grouping(region) - grouping(dim_branch_id) AS INTEGER) AS depth,
    country, region, dim_branch_id AS branch_id, count(*) AS loans,
    CAST(sum(outstanding_bal) AS DECIMAL(22, 2)) AS balance,
    CAST(sum(if(days_late >= 1, outstanding_bal, 0)) AS DECIMAL(22, 2)) AS late_1,
    CAST(sum(if(days_late >= 30, outstanding_bal, 0)) AS DECIMAL(22, 2)) AS late_30,
    CAST(sum(if(days_late >= 60, outstanding_bal, 0)) AS DECIMAL(22, 2)) AS late_60,
    late_1 / balance AS ratio_1, late_30 / balance AS ratio_30, late_60 / balance AS ratio_60
FROM ${analytics_mart}
WHERE outstanding_bal > 0
GROUP BY ROLLUP (country, region, dim_branch_id)
HAVING count(*) > 0
