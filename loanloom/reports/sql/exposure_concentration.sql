WITH exposures AS (
    SELECT loan_product, sum(outstanding_balance) AS exposure,
        row_number() OVER (PARTITION BY loan_product ORDER BY exposure) AS place,
        count(*) OVER (PARTITION BY loan_product) AS borrowers,
        CAST(sum(exposure) OVER (PARTITION BY loan_product) AS DECIMAL(22, 2)) AS balance
    FROM ${fact_loans}
    WHERE outstanding_balance > 0 AND customer_id <> ''
    GROUP BY loan_product, customer_id
)
SELECT loan_product, borrowers, balance, sum(pow(exposure / balance, 2)) AS hhi,
    sum((2 * place - borrowers - 1) * exposure) / (borrowers * balance) AS gini,
    sum(exposure) FILTER (place > borrowers - ceil(borrowers / 100)) / balance AS top_percent_share
FROM exposures
GROUP BY loan_product, borrowers, balance
