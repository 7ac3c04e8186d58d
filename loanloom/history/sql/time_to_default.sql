WITH endings AS (
    SELECT loan_product, CAST(coalesce(default_age, last_age) AS INTEGER) AS age_months,
        CAST(sum(count(*)) OVER (PARTITION BY loan_product ORDER BY age_months DESC) AS BIGINT) AS at_risk,
        count(default_age) AS defaults, count(*) - count(default_age) AS censored
    FROM ${loan_lives}
    GROUP BY loan_product, age_months
)
SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY loan_product ORDER BY age_months) AS survival
FROM endings
