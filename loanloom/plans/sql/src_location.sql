SELECT branch_id, branch_name, region, country, manager_name, opened_date, branch_type
FROM ${typed_branches}
