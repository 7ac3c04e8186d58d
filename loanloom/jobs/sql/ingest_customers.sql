SELECT * EXCLUDE (delivery)
FROM ${delivered_customers}
WHERE delivery = (SELECT max(delivery) FROM ${loadable_files})
