-- Dimension rows for the relation `customer_text`, each with its `source` row.
SELECT md5(customer_id) AS sur_customer_id, customer_id, customer_name,
    coalesce(MAP {'MALE': 'Male', 'FEMALE': 'Female'}[gender], 'Unknown') AS gender,
    dob, marital_status, employment_status, income_bracket, region, credit_score, source
FROM ${typed_customers}
WHERE customer_id <> ''
