-- Every staged loan row, cleaned, with the numbers of dimension rows that it matches.
WITH loan_text AS (FROM raw_loans), borrowers AS ${dim_customers}, offices AS ${dim_location}
SELECT loan_id, customer_id, branch_id, loan_amount, outstanding_balance, source.filename,
    (SELECT count(*) FROM borrowers WHERE borrowers.customer_id = loans.customer_id) AS customer_rows,
    (SELECT count(*) FROM offices WHERE offices.branch_id = loans.branch_id) AS branch_rows
FROM ${typed_loans} AS loans
