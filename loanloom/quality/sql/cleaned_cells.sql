-- Every value of the three full exports beside what cleaning makes of it, as text.
WITH loan_text AS (FROM raw_loans), customer_text AS (FROM raw_customers), both_forms AS (
    SELECT 'raw_loans' AS table_name, to_json(typed) AS cleaned_row FROM ${typed_loans} AS typed
    UNION ALL
    SELECT 'raw_customers', to_json(typed) FROM ${typed_customers} AS typed
    UNION ALL
    SELECT 'raw_branches', to_json(typed) FROM ${typed_branches} AS typed
)
SELECT table_name, cleaned_row -> 'source' ->> 'filename' AS filename, column_name,
    cleaned_row -> 'source' ->> column_name AS raw_value, cleaned_row ->> column_name AS cleaned
FROM (SELECT *, unnest(json_keys(cleaned_row)) AS column_name FROM both_forms)
WHERE column_name <> 'source'
