WITH positions AS ${loan_positions}, cash AS (FROM ${fact_payments} WHERE entry_type <> 'write_off'), defaulted AS (
    SELECT loan_id, loan_product, outstanding_balance AS exposure, extract_date AS defaulted_on,
        date_diff('month', extract_date, (SELECT max(extract_date) FROM positions)) AS observed
    FROM positions
    WHERE days_late >= 60 AND outstanding_balance > 0
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY extract_date) = 1
), receipts AS (
    SELECT loan_id, date_diff('month', defaulted_on, paid_on) AS received_in, amount
    FROM cash JOIN defaulted USING (loan_id)
    UNION ALL
    SELECT loan_id, date_diff('month', defaulted_on, extract_date), exposure
    FROM positions JOIN defaulted USING (loan_id)
    WHERE days_late < 1
), months AS (
    SELECT loan_product, k, exposure,
        greatest(exposure - coalesce(sum(amount) FILTER (received_in BETWEEN 1 AND k - 1), 0), 0) AS owed_before,
        greatest(exposure - coalesce(sum(amount) FILTER (received_in BETWEEN 1 AND k), 0), 0) AS owed_after
    FROM (SELECT *, unnest(generate_series(0, observed)) AS k FROM defaulted) LEFT JOIN receipts USING (loan_id)
    GROUP BY loan_id, loan_product, k, exposure
), rates AS (
    SELECT loan_product, count(*) AS loans, sum(exposure) AS exposed, sum(owed_before - owed_after) AS collected,
        coalesce(CAST(sum(owed_after) AS DOUBLE) / nullif(sum(owed_before), 0), 1) AS remaining
    FROM months
    GROUP BY loan_product, k
)
SELECT loan_product, max(loans) AS defaults, CAST(max(exposed) AS DECIMAL(22, 2)) AS exposure,
    CAST(sum(collected) AS DECIMAL(22, 2)) AS recovered, product(remaining) AS lgd
FROM rates
GROUP BY loan_product
