WITH positions AS ${loan_positions}, periods AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_extract
    FROM (SELECT DISTINCT extract_date FROM positions)
), paid AS (
    SELECT extract_date, loan_id, sum(principal) FILTER (entry_type = 'repayment') AS by_repayment,
        sum(principal) FILTER (entry_type = 'write_off') AS by_write_off
    FROM ${fact_payments} JOIN periods ON paid_on > previous_extract AND paid_on <= extract_date
    GROUP BY ALL
)
SELECT extract_date, loan_id,
    CASE
        WHEN was_there THEN earlier.outstanding_balance
        WHEN later.disbursement_date BETWEEN previous_extract + 1 AND extract_date THEN later.loan_amount
    END AS opening,
    CAST(coalesce(by_repayment, 0) AS DECIMAL(22, 2)) AS repaid,
    CAST(coalesce(by_write_off, 0) AS DECIMAL(22, 2)) AS written_off,
    later.outstanding_balance AS closing,
    CAST(coalesce(opening, 0) - repaid - written_off - coalesce(closing, 0) AS DECIMAL(22, 2)) AS unexplained,
    CASE
        WHEN opening IS NULL THEN if(closing IS NULL, 'no_balances', 'no_opening')
        ELSE if(closing IS NULL, 'no_closing', 'mismatch')
    END AS reason
FROM ${position_pairs} FULL JOIN paid USING (extract_date, loan_id) JOIN periods USING (extract_date)
WHERE unexplained <> 0
