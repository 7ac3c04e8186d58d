WITH chosen AS (
    SELECT max(delivery) AS delivery
    FROM (SELECT delivery FROM ${loadable_files} GROUP BY delivery HAVING count(DISTINCT folder) = 3)
),
raw_loans AS (SELECT * FROM ${delivered_loans} JOIN chosen USING (delivery)),
raw_customers AS (SELECT * FROM ${delivered_customers} JOIN chosen USING (delivery)),
raw_branches AS (SELECT * FROM ${delivered_branches} JOIN chosen USING (delivery))
SELECT * FROM ${analytics_mart}
