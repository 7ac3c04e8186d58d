WITH aged AS (
    SELECT *, CAST(date_trunc('month', min(disbursement_date) OVER (PARTITION BY loan_id)) AS DATE) AS cohort_month,
        date_diff('month', cohort_month, extract_date) AS age,
        date_diff('month', cohort_month, min(extract_date) OVER ()) AS first_age,
        date_diff('month', cohort_month, max(extract_date) OVER ()) AS last_age
    FROM ${loan_positions}
), labelled AS (
    SELECT loan_id, cohort_month, horizon,
        CASE
            WHEN first_age > 0 OR last_age < horizon THEN NULL
            WHEN max(days_late) FILTER (age BETWEEN 0 AND horizon) >= 60 THEN 1
            WHEN min(outstanding_balance) FILTER (age BETWEEN 0 AND horizon) <= 0 THEN 0
            WHEN count(days_late) FILTER (age = horizon) > 0 THEN 0
        END AS label
    FROM aged, (VALUES (6), (12)) AS horizons (horizon)
    GROUP BY loan_id, cohort_month, horizon, first_age, last_age
)
SELECT loan_id, cohort_month,
    max(label) FILTER (horizon = 6) AS default_within_6, max(label) FILTER (horizon = 12) AS default_within_12
FROM labelled
GROUP BY ALL
