SELECT *, loans / sum(loans) OVER (PARTITION BY extract_date, from_bucket) AS roll_rate
FROM (
    SELECT earlier.extract_date, earlier.bucket AS from_bucket, coalesce(later.bucket, 'gone') AS to_bucket,
        count(*) AS loans, CAST(sum(was) AS DECIMAL(22, 2)) AS balance
    FROM ${position_pairs}
    WHERE was_there
    GROUP BY ALL
)
