SELECT load_id, max(first_completed) AS ready_at, (SELECT count(*) FROM ${analytics_mart}) AS mart_rows
FROM (
    SELECT load_id, table_name, min(event_at) AS first_completed
    FROM load_events
    WHERE status = 'completed' AND table_name IN ('loans', 'customers', 'location')
    GROUP BY ALL
)
GROUP BY load_id
HAVING count(*) = 3
