WITH states AS (
    SELECT customer_id, max(marital_status) AS marital_status, max(employment_status) AS employment_status,
        max(income_bracket) AS income_bracket, max(region) AS region, max(credit_score) AS credit_score,
        CAST(NULL AS TIMESTAMPTZ) AS valid_from
    FROM ${dim_customers}
    GROUP BY customer_id
    UNION ALL
    SELECT customer_id, marital_status, employment_status, income_bracket, region, credit_score, changed_at
    FROM ${usable_customer_updates}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, changed_at)
), changes AS (
    SELECT *, json_array(marital_status, employment_status, income_bracket, region, credit_score) AS profile
    FROM states
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, * EXCLUDE (customer_id, profile),
    lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
