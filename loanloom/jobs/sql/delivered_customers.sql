SELECT
    fields[list_position(header, 'customer_id')] AS customer_id,
    fields[list_position(header, 'customer_name')] AS customer_name,
    fields[list_position(header, 'gender')] AS gender,
    fields[list_position(header, 'dob')] AS dob,
    fields[list_position(header, 'marital_status')] AS marital_status,
    fields[list_position(header, 'employment_status')] AS employment_status,
    fields[list_position(header, 'income_bracket')] AS income_bracket,
    fields[list_position(header, 'region')] AS region,
    fields[list_position(header, 'credit_score')] AS credit_score,
    filename,
    delivery
FROM ${accepted_records}
WHERE folder = 'customer'
