SELECT cohort_month, CAST(age AS INTEGER) AS months_on_book, count(*) AS loans,
    count(*) FILTER (default_age <= age) AS defaulted, defaulted / loans AS default_rate
FROM (SELECT *, unnest(range(cohort_age + 1)) AS age FROM ${loan_lives})
GROUP BY cohort_month, age
