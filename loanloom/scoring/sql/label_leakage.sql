WITH cells AS (
    SELECT *
    FROM (
        SELECT target_default,
            COLUMNS('disbursed_amt|outstanding_bal|interest_rate|days_late|par_.*|disbursement_(month|year)')::DOUBLE
        FROM ${ml_training}
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (target_default))))
), placed AS (
    SELECT *, (rank() OVER so_far + count(*) OVER so_far) / 2 AS mean_rank,
        sum(target_default) OVER so_far AS bads_so_far, nullif(sum(target_default) OVER whole, 0) AS bads,
        sum(1 - target_default) OVER so_far AS goods_so_far, nullif(sum(1 - target_default) OVER whole, 0) AS goods
    FROM cells
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY value NULLS FIRST)
)
SELECT column_name, (sum(mean_rank * target_default) - bads * (bads + 1) / 2) / (bads * goods) AS auc,
    max(abs(bads_so_far / bads - goods_so_far / goods)) AS ks,
    NOT regexp_matches(column_name, 'days_late|par_') AS in_inference_set
FROM placed
GROUP BY column_name, bads, goods
