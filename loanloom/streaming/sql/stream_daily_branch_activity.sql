SELECT CAST(make_timestamp(epoch_us(changed_at)) AS DATE) AS activity_date, branch_id, count(*) AS updates,
    count(DISTINCT loan_id) AS loans, count(DISTINCT loan_id) FILTER (days_late >= 60) AS loans_in_default,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_arrivals
FROM ${usable_loan_updates}
GROUP BY ALL
