WITH cohorts AS (
    SELECT loan_product, make_date(disbursement_year, disbursement_month, 1) AS cohort_month,
        disbursement_month_rank AS month_rank, count(*) AS loans,
        CAST(sum(coalesce(disbursed_amt, 0)) AS DECIMAL(22, 2)) AS disbursed, avg(default_status) AS default_rate
    FROM ${analytics_mart}
    WHERE disbursement_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, CAST(sum(earlier.disbursed) AS DECIMAL(22, 2)) AS cumulative_disbursed,
    CAST(sum(earlier.disbursed) FILTER (date_diff('month', earlier.cohort_month, this.cohort_month) < 12)
        AS DECIMAL(22, 2)) AS trailing_12_disbursed
FROM cohorts AS this
JOIN cohorts AS earlier
    ON earlier.loan_product IS NOT DISTINCT FROM this.loan_product AND earlier.cohort_month <= this.cohort_month
GROUP BY ALL
