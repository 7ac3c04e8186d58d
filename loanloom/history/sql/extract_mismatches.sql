WITH latest AS (SELECT * FROM ${loan_positions} QUALIFY extract_no = max(extract_no) OVER ())
SELECT latest.loan_id, extract_date,
    if(count(facts.loan_id) = 0, 'missing', concat_ws(',',
        if(latest.branch_id IS DISTINCT FROM max(facts.branch_id), 'branch_id', NULL),
        if(latest.days_late IS DISTINCT FROM max(facts.days_late), 'days_late', NULL),
        if(latest.outstanding_balance IS DISTINCT FROM max(facts.outstanding_balance), 'outstanding_balance', NULL)
    )) AS mismatch,
    latest.outstanding_balance AS extract_balance, max(facts.outstanding_balance) AS fact_balance
FROM latest LEFT JOIN ${fact_loans} AS facts ON facts.loan_id = latest.loan_id
GROUP BY latest.loan_id, extract_date, latest.branch_id, latest.days_late, latest.outstanding_balance
HAVING mismatch <> ''
