SELECT loan_product, default_flag, if(days_late >= 60, 1, 0) AS default_status, count(*) AS loans,
    count(*) - count(days_late) AS unknown_lateness,
    CAST(sum(coalesce(outstanding_balance, 0)) AS DECIMAL(22, 2)) AS balance,
    count(*) / any_value(product_loans) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY loan_product) AS product_loans FROM ${fact_loans})
GROUP BY ALL
