-- Each loan in two successive extracts. `was_there` and `is_there` say in which of them it occurs.
WITH positions AS ${loan_positions}, extracts AS (SELECT DISTINCT extract_no, extract_date FROM positions)
SELECT extracts.extract_date, coalesce(earlier.loan_id, later.loan_id) AS loan_id, earlier, later,
    earlier.loan_id IS NOT NULL AS was_there, later.loan_id IS NOT NULL AS is_there,
    coalesce(earlier.outstanding_balance, 0) AS was, coalesce(later.outstanding_balance, 0) AS now
FROM positions AS earlier
FULL JOIN positions AS later ON later.loan_id = earlier.loan_id AND later.extract_no = earlier.extract_no + 1
JOIN extracts ON extracts.extract_no = coalesce(later.extract_no, earlier.extract_no + 1)
WHERE extracts.extract_no > 1
