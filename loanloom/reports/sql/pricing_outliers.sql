WITH priced AS (
    SELECT loan_id, dim_branch_id AS branch_id, loan_product, disbursement_year, interest_rate
    FROM ${analytics_mart}
    WHERE interest_rate IS NOT NULL
), peers AS (
    SELECT product, year, rates[(len(rates) + 3) // 4] AS q1, rates[(len(rates) + 1) // 2] AS median_rate,
        rates[(3 * len(rates) + 3) // 4] AS q3
    FROM (
        SELECT loan_product AS product, disbursement_year AS year, list_sort(list(interest_rate)) AS rates
        FROM priced
        GROUP BY ALL
    )
)
SELECT priced.*, q1, median_rate, q3, if(interest_rate < q1, 'low', 'high') AS side
FROM priced JOIN peers ON loan_product IS NOT DISTINCT FROM product AND disbursement_year IS NOT DISTINCT FROM year
WHERE interest_rate NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
