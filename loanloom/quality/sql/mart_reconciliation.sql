SELECT filename, count(*) AS raw_rows,
    count(*) FILTER (keyless) AS keyless_rows,
    count(*) FILTER (NOT keyless AND copies = 0) AS orphan_rows,
    CAST(sum(if(copies > 1, copies - 1, 0)) AS BIGINT) AS extra_rows,
    CAST(sum(copies) AS BIGINT) AS mart_rows,
    CAST(sum(amount) AS DECIMAL(22, 2)) AS raw_amount,
    CAST(sum(if(keyless, amount, 0)) AS DECIMAL(22, 2)) AS keyless_amount,
    CAST(sum(if(NOT keyless AND copies = 0, amount, 0)) AS DECIMAL(22, 2)) AS orphan_amount,
    CAST(sum(if(copies > 1, (copies - 1) * amount, 0)) AS DECIMAL(22, 2)) AS extra_amount,
    CAST(sum(copies * amount) AS DECIMAL(22, 2)) AS mart_amount
FROM (
    SELECT filename, coalesce(loan_amount, 0) AS amount, nullif(loan_id, '') IS NULL AS keyless,
        if(keyless, 0, customer_rows * branch_rows) AS copies
    FROM ${matched_loans}
)
GROUP BY filename
