SELECT CAST(floor(credit_score / 50) * 50 AS BIGINT) AS score_band,
    CAST(floor((strftime(disbursement_date, '%Y%m%d')::INTEGER - strftime(dob, '%Y%m%d')::INTEGER) / 100000) * 10
        AS INTEGER) AS age_band,
    count(*) AS loans, count(par_90) AS defaults, count(par_90) / count(*) AS default_rate,
    avg(interest_rate) AS mean_interest_rate
FROM ${fact_loans} AS facts JOIN ${dim_customers} AS borrowers USING (customer_id)
GROUP BY ALL
