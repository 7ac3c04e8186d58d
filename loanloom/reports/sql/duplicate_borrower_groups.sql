-- DuckDB's edit distance counts bytes, so one edit is spelled out as dropping one character from either name or both.
WITH RECURSIVE people AS (
    SELECT DISTINCT customer_id, dob, lower(customer_name) AS name
    FROM ${dim_customers}
    WHERE dob IS NOT NULL AND customer_name <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM people AS a JOIN people AS b USING (dob)
    WHERE a.customer_id <> b.customer_id AND abs(length(a.name) - length(b.name)) <= 1
        AND list_bool_or(list_transform(range(1, greatest(length(a.name), length(b.name)) + 1), lambda gap:
            left(a.name, gap - 1) = left(b.name, gap - 1)
            AND (a.name[gap + 1:] IN (b.name[gap + 1:], b.name[gap:]) OR a.name[gap:] = b.name[gap + 1:])))
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS customer_id, min(b) AS group_id, count(DISTINCT b) AS group_size,
    CAST(sum(if(outstanding_balance > 0, outstanding_balance, 0)) AS DECIMAL(22, 2)) AS group_exposure
FROM reached LEFT JOIN ${fact_loans} AS facts ON facts.customer_id = b
GROUP BY a
