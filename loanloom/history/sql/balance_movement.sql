WITH pairs AS (
    SELECT *, was_there AND is_there AND earlier.branch_id IS DISTINCT FROM later.branch_id AS moved
    FROM ${position_pairs}
), postings AS (
    SELECT extract_date, earlier.branch_id, was AS opening, 0 AS added, if(is_there, 0, was) AS removed,
        0 AS moved_in, if(moved, was, 0) AS moved_out, 0 AS net_change, 0 AS closing
    FROM pairs
    WHERE was_there
    UNION ALL
    SELECT extract_date, later.branch_id, 0, if(was_there, 0, now), 0, if(moved, was, 0), 0,
        if(was_there, now - was, 0), now
    FROM pairs
    WHERE is_there
)
SELECT extract_date, branch_id, CAST(sum(COLUMNS(* EXCLUDE (extract_date, branch_id))) AS DECIMAL(22, 2))
FROM postings
GROUP BY ALL
