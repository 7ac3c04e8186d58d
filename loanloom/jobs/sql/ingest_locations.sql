SELECT * EXCLUDE (delivery)
FROM ${delivered_branches}
WHERE delivery = (SELECT max(delivery) FROM ${loadable_files})
