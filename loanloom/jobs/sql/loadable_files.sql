SELECT path, split_part(path, '/', 1) AS delivery, split_part(path, '/', 2) AS folder, content
FROM csv_files
WHERE regexp_full_match(path, '[^/]+/(fact_db|customer|location)/[^/]*\.csv')
