WITH customer_text AS (FROM raw_customers)
SELECT * EXCLUDE (source) FROM ${keyed_customers}
