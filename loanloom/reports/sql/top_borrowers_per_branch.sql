SELECT branch_id,
    CAST(row_number() OVER (PARTITION BY branch_id ORDER BY exposure DESC, customer_id) AS INTEGER) AS place,
    customer_id, loans, exposure, late_exposure, exposure / sum(exposure) OVER (PARTITION BY branch_id) AS share
FROM (
    SELECT branch_id, customer_id, count(*) AS loans, CAST(sum(outstanding_balance) AS DECIMAL(22, 2)) AS exposure,
        CAST(sum(if(days_late >= 1, outstanding_balance, 0)) AS DECIMAL(22, 2)) AS late_exposure
    FROM ${fact_loans}
    WHERE outstanding_balance > 0 AND customer_id <> '' AND branch_id <> ''
    GROUP BY ALL
)
QUALIFY place <= 20
