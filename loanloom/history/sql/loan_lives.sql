SELECT loan_id, cohort_month, max(loan_product) AS loan_product, min(age) FILTER (days_late >= 60) AS default_age,
    max(age) AS last_age, date_diff('month', cohort_month, last_extract) AS cohort_age
FROM (
    SELECT *, CAST(date_trunc('month', min(disbursement_date) OVER (PARTITION BY loan_id)) AS DATE) AS cohort_month,
        greatest(date_diff('month', cohort_month, extract_date), 0) AS age,
        min(extract_date) OVER () AS first_extract, max(extract_date) OVER () AS last_extract
    FROM ${loan_positions}
)
WHERE cohort_month BETWEEN date_trunc('month', first_extract) AND last_extract
GROUP BY loan_id, cohort_month, last_extract
