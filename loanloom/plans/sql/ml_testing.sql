-- On the run date 2025-11-30, six months of observation end the set on 30 May.
SELECT * FROM ${labelled_loans} WHERE disbursement_year = 2025 AND disbursement_date <= DATE '2025-05-30'
