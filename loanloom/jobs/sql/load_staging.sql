WITH files AS (
    SELECT delivery, folder, len(list_filter(records, lambda record: len(record) = len(header))) AS accepted
    FROM ${parsed_files}
), loads AS (
    SELECT delivery, count(DISTINCT folder) = 3 AS complete,
        unnest(['fact_db', 'customer', 'location']) AS folder, unnest(['loans', 'customers', 'location']) AS table_name
    FROM files
    GROUP BY delivery
), counted AS (
    SELECT delivery, table_name, complete, count(accepted) AS files, if(complete, sum(accepted), NULL) AS loaded
    FROM loads LEFT JOIN files USING (delivery, folder)
    GROUP BY delivery, table_name, complete
)
SELECT delivery AS load_id, table_name, if(complete, 'completed', 'failed') AS status, files,
    CAST(coalesce(loaded, 0) AS BIGINT) AS loaded_rows,
    CAST(coalesce(last_value(loaded IGNORE NULLS) OVER (PARTITION BY table_name ORDER BY delivery), 0) AS BIGINT)
        AS staged_rows
FROM counted
