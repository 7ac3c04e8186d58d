WITH positions AS ${loan_positions}, spells AS (
    SELECT loan_id, min(extract_date) AS start_date, max(extract_date) AS end_date, max(extract_no) AS last_no,
        CAST(count(*) AS INTEGER) AS extracts, max(days_late) AS peak_days_late
    FROM (
        SELECT *, extract_no - row_number() OVER (PARTITION BY loan_id ORDER BY extract_no) AS island
        FROM positions
        WHERE days_late >= 1
    )
    GROUP BY loan_id, island
)
SELECT spells.loan_id,
    CAST(row_number() OVER (PARTITION BY spells.loan_id ORDER BY start_date) AS INTEGER) AS spell_no,
    start_date, end_date, extracts, peak_days_late,
    CASE
        WHEN last_no = (SELECT max(extract_no) FROM positions) THEN 'open'
        WHEN bucket = 'par_0' THEN 'cured'
        ELSE coalesce(bucket, 'gone')
    END AS outcome
FROM spells LEFT JOIN positions ON positions.loan_id = spells.loan_id AND extract_no = last_no + 1
