WITH updates AS (
    SELECT *, days_late >= 60 AS in_default,
        coalesce(lag(in_default) OVER (PARTITION BY loan_id ORDER BY changed_at, update_id),
            loan_id IN (SELECT loan_id FROM ${fact_loans} WHERE days_late >= 60)) AS was_in_default
    FROM ${usable_loan_updates}
    WHERE days_late IS NOT NULL
)
SELECT update_id, loan_id, changed_at, if(in_default, 'defaulted', 'recovered') AS transition,
    CAST(row_number() OVER (PARTITION BY loan_id ORDER BY changed_at, update_id) AS INTEGER) AS transition_no,
    days_late, outstanding_balance
FROM updates
WHERE in_default <> was_in_default
