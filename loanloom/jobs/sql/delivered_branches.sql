SELECT
    fields[list_position(header, 'branch_id')] AS branch_id,
    fields[list_position(header, 'branch_name')] AS branch_name,
    fields[list_position(header, 'region')] AS region,
    fields[list_position(header, 'country')] AS country,
    fields[list_position(header, 'manager_name')] AS manager_name,
    fields[list_position(header, 'opened_date')] AS opened_date,
    fields[list_position(header, 'branch_type')] AS branch_type,
    filename,
    delivery
FROM ${accepted_records}
WHERE folder = 'location'
