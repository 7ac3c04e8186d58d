WITH compared AS (
    SELECT delivery, row_number() OVER (ORDER BY delivery DESC) AS age
    FROM ${loadable_files}
    GROUP BY delivery
    HAVING count(DISTINCT folder) = 3
    QUALIFY age <= 2
),
loan_text AS (SELECT * FROM ${delivered_loans} JOIN compared USING (delivery)),
customer_text AS (SELECT * FROM ${delivered_customers} JOIN compared USING (delivery)),
raw_branches AS (SELECT * FROM ${delivered_branches} JOIN compared USING (delivery)),
cleaned AS (
    SELECT 'loans' AS table_name, loan_id AS id, source.age, to_json(typed) AS whole FROM ${typed_loans} AS typed
    UNION ALL
    SELECT 'customers', customer_id, source.age, to_json(typed) FROM ${typed_customers} AS typed
    UNION ALL
    SELECT 'location', branch_id, source.age, to_json(typed) FROM ${typed_branches} AS typed
), ids AS (
    SELECT table_name, id, list(DISTINCT content ORDER BY content) FILTER (age = 2) AS older,
        list(DISTINCT content ORDER BY content) FILTER (age = 1) AS newer
    FROM (SELECT *, json_merge_patch(whole, '{"source": null}')::VARCHAR AS content FROM cleaned)
    WHERE id <> ''
    GROUP BY ALL
)
SELECT table_name, count(*) FILTER (older IS NULL) AS added, count(*) FILTER (newer IS NULL) AS removed,
    count(*) FILTER (older <> newer) AS changed, count(*) FILTER (older = newer) AS unchanged
FROM ids
GROUP BY table_name
