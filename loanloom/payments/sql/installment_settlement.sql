WITH loan_text AS (FROM loan_extracts), terms AS (
    SELECT loan_id, max(disbursement_date) AS paid_out, max(maturity_date) AS matures,
        max(installment_amount) AS installment_amount, max(source.extract_date) AS cutoff
    FROM ${keyed_loans}
    GROUP BY loan_id
), installments AS (
    SELECT *, CAST(paid_out + to_months(installment_no) AS DATE) AS due_date
    FROM (
        SELECT *, CAST(unnest(generate_series(1, date_diff('month', paid_out, matures))) AS INTEGER) AS installment_no
        FROM terms
        WHERE installment_amount > 0
    )
    WHERE due_date <= cutoff
), cash AS (
    SELECT loan_id, paid_on, sum(amount) OVER (PARTITION BY loan_id ORDER BY paid_on) AS paid
    FROM ${fact_payments} JOIN terms USING (loan_id)
    WHERE entry_type = 'repayment' AND paid_on <= cutoff
)
SELECT loan_id, installment_no, due_date, installment_amount,
    min(paid_on) FILTER (paid >= installment_no * installment_amount) AS settled_on,
    CAST(least(greatest(installment_no * installment_amount - coalesce(max(paid), 0), 0), installment_amount)
        AS DECIMAL(12, 2)) AS unpaid,
    CAST(greatest(coalesce(settled_on, cutoff) - due_date, 0) AS INTEGER) AS days_late
FROM installments LEFT JOIN cash USING (loan_id)
GROUP BY loan_id, installment_no, due_date, installment_amount, cutoff
