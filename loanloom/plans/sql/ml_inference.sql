SELECT * EXCLUDE (days_late, par_0, par_30, par_60, par_90, target_default)
FROM ${labelled_loans}
WHERE disbursement_year = 2025 AND disbursement_month = 11 AND target_default = 0
