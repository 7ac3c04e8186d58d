WITH changed AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at)
    FROM ${usable_customer_updates}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), borrowers AS (
    SELECT * FROM changed
    UNION ALL
    SELECT * FROM ${dim_customers} WHERE customer_id NOT IN (SELECT customer_id FROM changed)
), facts AS ${upsert_fact_loans}
SELECT * FROM ${mart_of_star}
