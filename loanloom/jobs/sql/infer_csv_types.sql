WITH columns AS (
    SELECT path, folder, header, records, unnest(list_distinct(header)) AS column_name
    FROM ${parsed_files}
    WHERE delivery = (SELECT max(delivery) FROM ${loadable_files})
), cells AS (
    SELECT path, folder, column_name, nullif(unnest(list_append(list_transform(
        list_filter(records, lambda record: len(record) = len(header)),
        lambda record: record[list_position(header, column_name)]), '')), '') AS value
    FROM columns
), typed AS (
    SELECT path, folder, column_name, count(value) AS filled, CASE
        WHEN count(value) = 0 THEN NULL
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_or(value IS NOT NULL AND (value[:4] = '0000' OR TRY_CAST(value[:10] AS DATE) IS NULL)) THEN 'string'
        WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')) THEN 'timestamp'
        ELSE 'string'
    END AS inferred
    FROM cells
    GROUP BY GROUPING SETS ((path, folder, column_name), (folder, column_name))
)
SELECT files.path, column_name, files.filled, files.inferred AS file_type, folders.inferred AS table_type
FROM typed AS files JOIN typed AS folders USING (folder, column_name)
WHERE files.path IS NOT NULL AND folders.path IS NULL
