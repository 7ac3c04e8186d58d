WITH facts AS ${fact_loans}, borrowers AS ${dim_customers}
SELECT * FROM ${mart_of_star}
