WITH runs AS (
    SELECT run_date, cutoff, unnest(['analytics', 'ml_training', 'ml_testing', 'ml_inference']) AS table_name
    FROM (VALUES
        (DATE '2025-03-31', DATE '2024-09-30'),
        (DATE '2025-08-31', DATE '2025-02-28'),
        (DATE '2026-04-01', DATE '2025-10-01')) AS dates(run_date, cutoff)
), days AS (
    SELECT disbursement_date AS day, default_status, count(*) AS loans FROM ${analytics_mart} GROUP BY ALL
)
SELECT run_date, table_name, CAST(coalesce(sum(loans), 0) AS BIGINT) AS row_count,
    min(day) AS first_disbursement, max(day) AS last_disbursement
FROM runs LEFT JOIN days ON CASE table_name
    WHEN 'ml_training' THEN year(day) BETWEEN 2022 AND 2024 AND day <= cutoff
    WHEN 'ml_testing' THEN day BETWEEN DATE '2025-01-01' AND least(cutoff, DATE '2025-10-01')
    WHEN 'ml_inference' THEN year(day) = 2025 AND month(day) = 11 AND default_status = 0
    ELSE true
END
GROUP BY ALL
