-- In cents, and with the rate in hundredths of a percent.
WITH RECURSIVE loans AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, loan_id, outstanding_balance,
        CAST(installment_amount * 100 AS BIGINT) AS due, CAST(interest_rate * 100 AS BIGINT) AS rate
    FROM ${fact_loans}
    WHERE outstanding_balance > 0 AND installment_amount > 0 AND interest_rate >= 0
), schedule AS (
    SELECT row_id, due, rate, 0 AS month, CAST(outstanding_balance * 100 AS BIGINT) AS owed,
        0::BIGINT AS earned, 0::BIGINT AS paid
    FROM loans
    UNION ALL
    SELECT row_id, due, rate, month + 1, greatest(owed + interest - due, 0), earned + interest,
        least(due, owed + interest)
    FROM (SELECT *, (owed * rate + 60000) // 120000 AS interest FROM schedule)
    WHERE owed > 0 AND month < 360 AND interest < due
)
SELECT loan_id, outstanding_balance, month IS NOT NULL AS repaid, month AS months_to_payoff,
    CAST(earned * 0.01 AS DECIMAL(22, 2)) AS total_interest, CAST(paid * 0.01 AS DECIMAL(12, 2)) AS last_payment
FROM loans LEFT JOIN (FROM schedule WHERE owed = 0) AS ends USING (row_id)
