WITH loans AS (
    SELECT customer_id, loan_id, min(disbursement_date) AS disbursement_date, max(maturity_date) AS maturity_date,
        max(loan_amount) AS amount
    FROM ${fact_loans}
    WHERE disbursement_date IS NOT NULL AND customer_id <> ''
    GROUP BY ALL
)
SELECT this.customer_id, this.loan_id, this.disbursement_date, count(earlier.loan_id) + 1 AS cycle_no,
    CAST(min(this.disbursement_date - earlier.disbursement_date) AS INTEGER) AS days_since_previous,
    CAST(sum(coalesce(earlier.amount, 0)) AS DECIMAL(22, 2)) AS prior_amount,
    count(*) FILTER (earlier.maturity_date > this.disbursement_date) AS running_loans
FROM loans AS this
LEFT JOIN loans AS earlier ON earlier.customer_id = this.customer_id
    AND (earlier.disbursement_date, earlier.loan_id) < (this.disbursement_date, this.loan_id)
GROUP BY ALL
