WITH facts AS ${fact_loans}, borrowers AS ${dim_customers}, offices AS ${dim_location}
SELECT loan_id, rule_name, count(*) AS bad_rows
FROM (
    SELECT loan_id, 'matures_before_disbursed' AS rule_name FROM facts WHERE maturity_date < disbursement_date
    UNION ALL
    SELECT loan_id, 'overdue_above_balance' FROM facts WHERE amount_overdue > 0 AND amount_overdue > outstanding_balance
    UNION ALL
    SELECT loan_id, 'late_without_start' FROM facts WHERE days_late >= 1 AND delinquency_start_date IS NULL
    UNION ALL
    SELECT loan_id, 'before_branch_opened' FROM facts
    WHERE disbursement_date < (SELECT min(opened_date) FROM offices WHERE offices.branch_id = facts.branch_id)
    UNION ALL
    SELECT loan_id, 'borrower_under_18' FROM facts
    WHERE EXISTS (
        FROM borrowers
        WHERE borrowers.customer_id = facts.customer_id
            AND strftime(disbursement_date, '%Y%m%d')::INTEGER - strftime(dob, '%Y%m%d')::INTEGER < 180000)
)
GROUP BY ALL
