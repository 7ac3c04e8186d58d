WITH loan_text AS (FROM raw_loans)
SELECT * EXCLUDE (source) FROM ${keyed_loans}
