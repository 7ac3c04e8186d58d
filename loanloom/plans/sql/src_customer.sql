WITH customer_text AS (FROM raw_customers)
SELECT customer_id, customer_name, gender, dob, marital_status, employment_status, income_bracket, region, credit_score
FROM ${typed_customers}
