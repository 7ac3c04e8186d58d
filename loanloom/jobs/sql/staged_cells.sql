-- Every value of the three full exports, one per row. An empty table has one null per column, with `present` null.
WITH loans AS (SELECT raw.* FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM raw_loans) AS raw ON true),
customers AS (SELECT raw.* FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM raw_customers) AS raw ON true),
branches AS (SELECT raw.* FROM (SELECT 1) LEFT JOIN (SELECT true AS present, * FROM raw_branches) AS raw ON true)
SELECT 'raw_loans' AS table_name, *
FROM loans UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (present))))
UNION ALL
SELECT 'raw_customers', *
FROM customers UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (present))))
UNION ALL
SELECT 'raw_branches', *
FROM branches UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (present))))
