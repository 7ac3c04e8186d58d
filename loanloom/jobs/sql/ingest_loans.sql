SELECT * EXCLUDE (delivery)
FROM ${delivered_loans}
WHERE delivery = (SELECT max(delivery) FROM ${loadable_files})
