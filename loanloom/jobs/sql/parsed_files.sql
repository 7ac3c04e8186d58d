-- Each loadable file with its normalised header and its other records, as lists of fields.
SELECT path, delivery, folder,
    list_transform(coalesce(lines[1], []), lambda field: trim(regexp_replace(
        lower(regexp_replace(field, '([a-z])([A-Z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '_')) AS header,
    lines[2:] AS records
FROM (
    SELECT *, list_transform(
        list_filter(
            list_transform(
                regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+'),
                lambda line: regexp_replace(line, '\r$$', '')),
            lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '(?:"[^"]*"|[^",])*,'),
            lambda field: if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]))) AS lines
    FROM ${loadable_files}
)
