SELECT
    CASE
        WHEN disbursement_date IS NULL THEN 'no_date'
        WHEN disbursement_year < 2022 THEN 'too_old'
        WHEN disbursement_year < 2025 THEN 'training'
        WHEN disbursement_date < DATE '2025-05-31' THEN 'testing'
        WHEN disbursement_date < DATE '2025-10-02' THEN 'not_yet_observed'
        WHEN disbursement_date < DATE '2025-11-01' THEN 'gap'
        WHEN disbursement_date < DATE '2025-12-01' THEN if(default_status = 0, 'inference', 'already_defaulted')
        ELSE 'too_new'
    END AS segment,
    count(*) AS row_count, count(par_90) AS defaults, count(DISTINCT fact_customer_id) AS borrowers,
    count(DISTINCT trained.customer) AS borrowers_in_training
FROM ${analytics_mart} AS mart
LEFT JOIN (SELECT DISTINCT fact_customer_id AS customer FROM ${ml_training}) AS trained ON customer = fact_customer_id
GROUP BY ALL
