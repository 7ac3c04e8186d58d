WITH loan_text AS (SELECT DISTINCT * FROM loan_updates WHERE changed_at IS NOT NULL)
SELECT * EXCLUDE (source), source.update_id, source.changed_at, source.received_at FROM ${keyed_loans}
