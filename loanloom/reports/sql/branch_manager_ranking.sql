WITH years AS (
    SELECT disbursement_year, dim_branch_id AS branch_id, manager_name, count(*) AS loans,
        CAST(sum(coalesce(disbursed_amt, 0)) AS DECIMAL(22, 2)) AS disbursed,
        sum(interest_rate * disbursed_amt) FILTER (disbursed_amt > 0)
            / sum(disbursed_amt) FILTER (disbursed_amt > 0 AND interest_rate IS NOT NULL) AS weighted_rate,
        count(par_90) / count(*) AS default_rate
    FROM ${analytics_mart}
    WHERE disbursement_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (SELECT CAST(1 + count(*) AS INTEGER) FROM years AS other
        WHERE other.disbursement_year = this.disbursement_year AND other.default_rate < this.default_rate) AS risk_rank,
    (SELECT default_rate FROM years AS other
        WHERE other.disbursement_year = this.disbursement_year - 1 AND other.branch_id = this.branch_id
            AND other.manager_name IS NOT DISTINCT FROM this.manager_name) AS previous_default_rate
FROM years AS this
