SELECT CAST(grouping(gender, marital_status, employment_status, income_bracket) AS INTEGER) AS rolled_up,
    gender, marital_status, employment_status, income_bracket,
    count(*) AS loans, count(DISTINCT fact_customer_id) AS borrowers, count(par_90) AS defaults,
    avg(default_status) AS default_rate, CAST(sum(coalesce(disbursed_amt, 0)) AS DECIMAL(22, 2)) AS disbursed
FROM ${analytics_mart}
GROUP BY CUBE (gender, marital_status, employment_status, income_bracket)
HAVING count(*) > 0
