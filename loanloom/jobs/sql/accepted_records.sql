SELECT path AS filename, delivery, folder, header, list_transform(record, lambda field: nullif(field, '')) AS fields
FROM (SELECT path, delivery, folder, header, unnest(records) AS record FROM ${parsed_files})
WHERE len(record) = len(header)
