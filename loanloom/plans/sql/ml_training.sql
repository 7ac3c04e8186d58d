SELECT * FROM ${labelled_loans} WHERE disbursement_year IN (2022, 2023, 2024)
