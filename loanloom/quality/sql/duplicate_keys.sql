WITH loan_text AS (FROM raw_loans), customer_text AS (FROM raw_customers), keyed AS (
    SELECT 'loan' AS entity, loan_id AS key_value, source.loan_id AS spelling, to_json(typed) AS whole
    FROM ${typed_loans} AS typed
    UNION ALL
    SELECT 'customer', customer_id, source.customer_id, to_json(typed) FROM ${keyed_customers} AS typed
    UNION ALL
    SELECT 'branch', branch_id, source.branch_id, to_json(typed) FROM ${typed_branches} AS typed
)
SELECT entity, key_value, count(*) AS row_count,
    count(DISTINCT json_merge_patch(whole, '{"source": null}')) AS versions, count(DISTINCT spelling) AS spellings
FROM keyed
WHERE key_value <> ''
GROUP BY ALL
HAVING count(*) > 1
